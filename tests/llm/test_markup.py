from itertools import product

import numpy as np
from pyspark.sql import functions as F

from scorebook.llm import sitetree, transcripts


def test_article_without_its_surroundings(spark):
    page = ('<html><head><title>T</title><script>"<p>no</p>"</script></head><body><div class="top-menu">Menu</div><article><h1>A &amp;\n B</h1>'
            '<p><b>One<br>two <i>th</i>ree<p>x &lt; y<div class="ads">Buy</div><section id="comments"><p>Nice!</p></section></article>'
            '<footer>F</footer></body></html>')
    rows = [(1, "http://h.org/1", page), (2, "http://h.org/2", None), (3, None, ""), (4, "http://h.org/4", "just < text")]
    found = {r.page_id: r.text for r in sitetree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two three\nx < y", 2: "", 3: "", 4: "just < text"}


def test_names_do_not_drop_an_article_or_its_sections():
    page = ("<body><div class='layout has-sidebar'><div class=sidebar>Links</div><form id=search-form><article><h2 id='related-work'>Related work</h2>"
            "<section id='search-methods'><p>We search.</p></section><h2 id=search>Search</h2><div class='wide ads'>Buy</div></article></form></div></body>")
    assert [text for _, _, text in sitetree.text_blocks(page)] == ["Related work", "We search.", "Search"]


def test_branches_that_a_site_repeats_go(spark):
    rows = [(k, f"http://site.org/{k}", f"<body><div class=claim>Best site</div><div class=body><p>Story number {k}</p></div></body>") for k in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in sitetree.extract_text(pages).collect()} == {f"Story number {k}" for k in range(8)}
    assert sitetree.extract_text(pages.where(F.lit(False))).count() == 0


def test_the_site_tree_judges_inside_and_beside_articles(spark):
    page = ("<body><div class=claim>Best site</div><div class=text><p>Story {0}</p></div>"
            "<article><p>Teaser {0}</p><p>Read us daily</p><p>More {0}</p></article></body>")
    rows = [(k, f"http://site.org/{k}", page.format(k)) for k in range(8)]
    rows += [(10 + k, f"http://copies.org/{k}", "<article><h1>One</h1><p>article on all pages</p></article>") for k in range(8)]
    found = {r.page_id: r.text for r in sitetree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Story {k}\nTeaser {k}\nMore {k}" for k in range(8)} | {10 + k: "One\narticle on all pages" for k in range(8)}


def test_roles_are_recovered_where_markers_are_missing(spark):
    """The chats are made up for this test."""
    chats, states = [], []
    for k in range(60):
        marked = "" if k % 5 == 0 else "Assistant: "
        chats.append(f"User: What is {k}?\n{'' if marked else chr(10)}{marked}It is {k}.\nThat is all.\nUser: Thanks")
        states.append([0, 1, 4, 0])
    model = transcripts.fit_roles(chats[:40], states[:40])
    for chat in chats[40:]:
        turns = transcripts.parse(chat, model)
        assert [t["role"] for t in turns] == ["user", "assistant", "user"] and turns[1]["text"].endswith("\nThat is all.")
    frame = spark.createDataFrame([(1, None), (2, ""), (2, "AI: hi")], "conv_id long, transcript string")
    found = [r.chat for r in transcripts.format_chats(frame, model).orderBy("chat").collect()]
    assert found == ["", "", "<|assistant|>\nhi<|end|>\n"]


def test_paragraphs_and_code_stay_in_their_turn(spark):
    """The chats are made up for this test: answers have blank lines inside, and some turns lack a marker without one."""
    chats, states = [], []
    for k in range(90):
        marked = "" if k % 6 == 0 else "Assistant: "
        chats.append(f"User: How do I do {k}?\n{marked}Here it is:\n\ndef f():\n    return {k}\n\n\nThat is all.\nUser: Thanks")
        states.append([0, 1, 4, 4, 4, 0])
    model = transcripts.fit_on_sample(spark.createDataFrame(list(zip(chats, states)), "transcript string, states array<int>"))
    turns = transcripts.parse("Human: Write f.\nAI: Here it is:\n\ndef f(): ...\n\n\nDone.\n\nHuman: Thanks", model)
    assert turns == [{"role": "user", "text": "Write f."}, {"role": "assistant", "text": "Here it is:\n\ndef f(): ...\n\n\nDone."},
                     {"role": "user", "text": "Thanks"}]


def test_the_likeliest_path_equals_trying_all():
    random = np.random.default_rng(4)
    model = transcripts.RoleModel(*(np.log(random.dirichlet(np.ones(n), shape)) for n, shape in ((6, None), (6, 6), (60, 6))))
    for length in (1, 2, 5):
        symbols = random.integers(0, 60, length).tolist()

        def weight(path):
            moves = sum(model.move[a, b] for a, b in zip(path, path[1:]))
            return model.start[path[0]] + moves + sum(model.emit[state, symbol] for state, symbol in zip(path, symbols))

        assert model.states(symbols) == list(max(product(range(6), repeat=length), key=weight))
