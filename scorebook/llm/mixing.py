"""Mix sources to target weights by balanced (cube) sampling of whole documents."""

from __future__ import annotations

from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.callers import columns_aside
from scorebook.llm.rowkeys import ROW_KEY, with_row_key
from scorebook.operators.keys import assign_dense_ids
from scorebook.session import ensure_checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Units that one task balances at a time.
FLIGHT = 20_000

#: Units that each flight leaves for the next one, and the last one for the landing; at most a quarter of its units.
SPARE = 30


def count_words(text: str = "text") -> F.Column:
    """Number of words in the whole text; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Give each source its share of ``share`` times the total size.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources by
    code point, null last, take ``weights`` in turn. A target stops at
    ``most`` times its source's size and the excess is shared again by weight
    until none is above; each pass of that loop brings one row of sums to the
    driver and fills at least one more source.
    """
    sizes = sizes.withColumn("_last", F.col("source").isNull())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.pmod(F.col("_turn") - 1, F.lit(len(weights))) + 1
    weighted = (assign_dense_ids(sizes, "_turn", ["_last", "source"])
                .withColumn("_weight", F.element_at(cycle, turn.cast("int")))
                .withColumn("_most", F.col("source_size") * float(most)).checkpoint())
    total = float(weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = F.col("_most") <= F.col("_weight") * level
        held, weight = weighted.agg(F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        new = (total - (held or 0.0)) / weight if weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return weighted.select("source", "source_size", F.least("_most", F.col("_weight") * level).alias("target"))


def balance(chance: list[float], size: list[float], random: Random) -> list[float]:
    """Move inclusion probabilities to 0 or 1 while their sum and the expected total size stand still.

    Three undecided units leave one direction in which both totals keep; the
    step along it ends where a unit reaches 0 or 1, and the side is drawn so
    that each unit keeps its probability. At most two units are left undecided.
    """
    chance, active, coming = list(chance), [], iter(range(len(chance)))
    while True:
        active = [k for k in active if 0 < chance[k] < 1]
        while len(active) < 3 and (k := next(coming, None)) is not None:
            active.append(k)
        if len(active) < 3:
            return chance
        a, b, c = active
        direction = size[c] - size[b], size[a] - size[c], size[b] - size[a]
        if not any(direction):
            direction = 1, -1, 0
        moved = [(k, d) for k, d in zip(active, direction) if d]
        up = min((1 - chance[k] if d > 0 else chance[k]) / abs(d) for k, d in moved)
        down = min((chance[k] if d > 0 else 1 - chance[k]) / abs(d) for k, d in moved)
        move = up if random.random() * (up + down) < down else -down
        for k, d in moved:
            value = chance[k] + move * d
            chance[k] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value


def land(chance: list[float], size: list[float], random: Random) -> list[float]:
    """Decide a few units by their probabilities, then flip one or swap two while that brings the total size nearer."""
    taken = [float(random.random() < p) for p in chance]
    error = sum((t - p) * s for t, p, s in zip(taken, chance, size))
    while True:
        flips = [((1 - 2 * t) * s, k) for k, (t, s) in enumerate(zip(taken, size))]
        moves = [(abs(error + a), (i,)) for a, i in flips]
        moves += [(abs(error + a + b), (i, j)) for a, i in flips for b, j in flips if i < j and taken[i] != taken[j]]
        nearest, units = min(moves, default=(abs(error), ()))
        if nearest >= abs(error) - 1e-6:
            return taken
        for k in units:
            error += (1 - 2 * taken[k]) * size[k]
            taken[k] = 1 - taken[k]


def _decide(units: DataFrame, seed: int) -> DataFrame:
    """Decide every unit's ``chance``: groups of bounded size first, then what is left of them, until one is left."""
    decided = None
    schema = units.schema

    def fly(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(list(ROW_KEY), ignore_index=True)
        random = Random(f"{seed} {frame[ROW_KEY[0]].iloc[0]} {len(frame)}")
        chance, size = frame["chance"].tolist(), frame["size"].tolist()
        last = frame["groups"].iloc[0] == 1
        spare = min(SPARE, len(chance) // 4)
        chance = balance(chance[:len(chance) - spare], size, random) + chance[len(chance) - spare:]
        if last:
            left = [k for k, p in enumerate(chance) if 0 < p < 1]
            for k, p in zip(left, land([chance[k] for k in left], [size[k] for k in left], random)):
                chance[k] = p
        frame["chance"] = chance
        return frame[schema.names]

    while True:
        groups = units.groupBy("turn").agg(F.ceil(F.count("*") / FLIGHT).cast("int").alias("groups"))
        flown = (units.join(groups, "turn").withColumn("part", F.pmod(F.xxhash64(*ROW_KEY, F.lit(seed)), "groups"))
                 .groupBy("turn", "part").applyInPandas(fly, schema).checkpoint())
        open_ = "chance > 0 and chance < 1"
        done = flown.where(f"not ({open_})")
        decided = done if decided is None else decided.unionByName(done)
        units = flown.where(open_)
        if units.isEmpty():
            return decided


@columns_aside("source", "size")
def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document.

    ``documents`` has ``source``, ``size`` (words) and any other columns. Adds
    ``source_size``, ``target`` (both of the source) and ``copies``. A source
    whose target is r times its size takes each document floor(r) times and
    once more with the remaining probability; those draws are balanced, so
    that words and number of documents come near what is expected. Equal rows
    are one unit and get equal copies. The same rows give the same mix,
    however they are partitioned. A source of size 0 has target 0.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    keyed = with_row_key(documents)
    units = keyed.groupBy(*ROW_KEY, "source").agg(F.sum("size").alias("size")).checkpoint()
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (source_targets(sizes, weights, share, most).withColumn("rate", rate)
               .withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("turn", F.xxhash64("source")).checkpoint())
    joined = units.join(targets, units["source"].eqNullSafe(targets["source"])).drop("source")
    chance = F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))
    drawn = joined.withColumn("chance", F.when(chance < 1e-9, 0.0).otherwise(chance)).select(
        "turn", *ROW_KEY, "size", "chance")
    taken = (_decide(drawn.where("chance > 0"), seed).unionByName(drawn.where("chance = 0"))
             .join(targets.drop("source"), "turn")
             .select(*ROW_KEY, "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")))
    return keyed.join(taken, list(ROW_KEY)).drop(*ROW_KEY)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = documents.select("doc_id", "source", count_words().alias("size")).checkpoint()
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
