"""Recovering who speaks in chat transcripts, and writing turns in one form.

Each line block of a transcript shows features: a speaker's mark such as
``User:``, its length, a question mark.  A hidden Markov model of roles, learned
from labelled turns, joins these with how roles follow each other, and the
Viterbi path gives the roles.  Long transcripts are cut into blocks: each block
is first summed up as the best score from every role to every role, the best way
through the blocks is found, and then each block is solved on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1000
# Speaker marks at the start of a turn, by the role they usually stand for.
SPEAKER_MARKS = {
    "user": ["user", "human", "question", "q", "you", "me"],
    "assistant": ["assistant", "ai", "bot", "answer", "a", "model"],
    "system": ["system", "instructions", "context"],
}
_MARK = r"(?i)^\s*(?:#+\s*|<\|?|\[|\*\*)?(%s)(?:\|?>|\]|\*\*)?\s*[:>\n]\s*"


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of first roles, of a role after another, of features under a role."""

    roles: list[str]
    first: np.ndarray
    follow: np.ndarray
    shows: dict[int, list[float]]


def turn_features(text: Column) -> Column:
    """A small number that stands for a turn's mark, length and question mark."""
    mark = F.coalesce(*[F.when(text.rlike(_MARK % "|".join(marks)), n + 1) for n, marks in enumerate(SPEAKER_MARKS.values())], F.lit(0))
    length = F.least(F.lit(15), F.floor(F.log2(F.length(text) + 1))).cast("int")
    return F.coalesce(mark * 32 + length * 2 + text.contains("?").cast("int"), F.lit(-1))


def learn_roles(turns: DataFrame) -> RoleModel:
    """Count a role model over labelled turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns without a role are passed over.  Only counts by role and feature,
    whose number is fixed, come to the driver.  A mark counts as one prior
    sighting under its own role, so unseen marks still tell.
    """
    labelled = turns.where("role is not null").select("conv_id", "turn", "role", turn_features(F.col("text")).alias("shown"))
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "shown", "role"))
    counts = labelled.withColumn("before", before).groupBy("before", "role", "shown").count().collect()
    roles = sorted({r["role"] for r in counts} | set(SPEAKER_MARKS))
    place = {role: n for n, role in enumerate(roles)}
    first, follow = np.ones(len(roles)), np.ones((len(roles), len(roles)))
    shows = np.full((len(roles), 32 * (len(SPEAKER_MARKS) + 1)), 0.1)
    for n, role in enumerate(SPEAKER_MARKS):
        shows[place[role], 32 * (n + 1):32 * (n + 2)] += 10.0
    for r in counts:
        if r["before"] is None:
            first[place[r["role"]]] += r["count"]
        else:
            follow[place[r["before"]], place[r["role"]]] += r["count"]
        if r["shown"] >= 0:
            shows[place[r["role"]], r["shown"]] += r["count"]
    shares = np.log(shows / shows.sum(axis=1, keepdims=True)).T
    return RoleModel(roles, np.log(first / first.sum()), np.log(follow / follow.sum(axis=1, keepdims=True)),
                     {n: row for n, row in enumerate(shares.tolist())} | {-1: [0.0] * len(roles)})


def _best_scores(model: RoleModel, shown: np.ndarray, starts: bool) -> np.ndarray:
    """Best log probability from each role before a block to each role at its end."""
    scores = None
    for x in shown:
        shows = np.array(model.shows[int(x)])
        if scores is None:
            scores = (np.tile(model.first, (len(model.roles), 1)) if starts else model.follow) + shows
        else:
            scores = (scores[:, :, None] + model.follow[None]).max(axis=1) + shows
    return scores


def _best_path(steps: list[np.ndarray], start: np.ndarray, end: int | None = None) -> list[int]:
    """The best way through score matrices from the scores of the state before them."""
    back, scores = [], start
    for step in steps:
        ways = scores[:, None] + step
        back.append(ways.argmax(axis=0))
        scores = ways.max(axis=0)
    path = [int(scores.argmax()) if end is None else end]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def recover_roles(turns: DataFrame, model: RoleModel) -> DataFrame:
    """One row per turn with its recovered ``role`` and its canonical ``rendered`` form.

    ``turns`` has ``conv_id``, ``turn`` and ``text``.  Repeated rows count once.
    Turns with the same number follow each other by text; a null number comes
    first.  A turn without text shows nothing, so its role follows from its
    neighbours, and it renders as an empty turn.  A speaker's mark is not
    repeated in the text.
    """
    size = len(model.roles)

    @F.pandas_udf("array<double>")
    def summed_up(shown: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([_best_scores(model, x, s).ravel() for x, s in zip(shown, starts)])

    @F.pandas_udf("array<int>")
    def way_through(scores: pd.Series) -> pd.Series:
        # The state before a conversation has no meaning; its first block scores all alike.
        return pd.Series([_best_path([np.reshape(list(s), (size, size)) for s in x], np.zeros(size)) for x in scores])

    @F.pandas_udf("array<int>")
    def solved(shown: pd.Series, starts: pd.Series, before: pd.Series, end: pd.Series) -> pd.Series:
        paths = []
        for x, first, b, e in zip(shown, starts, before, end):
            steps = [model.follow + np.array(model.shows[int(n)]) for n in x]
            if first:
                steps[0] = np.tile(model.first, (size, 1)) + np.array(model.shows[int(x[0])])
            known = np.full(size, -np.inf)
            known[b] = 0.0
            paths.append(_best_path(steps, known, e)[1:])
        return pd.Series(paths)

    lines = turns.select("conv_id", "turn", "text").distinct()
    blocks = (
        lines.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 40)))
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "text", turn_features(F.col("text")).alias("shown")))).alias("lines"))
        .withColumn("shown", F.col("lines.shown")))
    firsts = blocks.groupBy("conv_id").agg(F.min("block").alias("first"))
    blocks = blocks.join(firsts.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn(
        "starts", F.col("block") == F.col("first")).drop("_conv", "first")
    ways = (
        blocks.select("conv_id", "block", summed_up("shown", "starts").alias("scores")).groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("block", "scores"))).alias("blocks"))
        .withColumn("way", way_through("blocks.scores"))
        .select(F.col("conv_id").alias("_conv"), "way", F.posexplode("blocks.block").alias("n", "_block"))
        .select("_conv", "_block", F.col("way")[F.col("n")].alias("before"), F.col("way")[F.col("n") + 1].alias("end")))
    paths = blocks.join(ways, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))).withColumn(
        "path", solved("shown", "starts", "before", "end"))
    names = F.array(*map(F.lit, model.roles))
    rows = paths.select("conv_id", F.explode(F.arrays_zip("lines", "path")).alias("line")).select(
        "conv_id", "line.lines.turn", "line.lines.text", names[F.col("line.path")].alias("role"))
    every_mark = "|".join(mark for marks in SPEAKER_MARKS.values() for mark in marks)
    body = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _MARK % every_mark, ""))
    return rows.withColumn("rendered", F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), body, F.lit("\n<|end|>\n")))
