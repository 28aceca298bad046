"""Column expressions shared by the jobs: exact decimal measures and value rules."""
