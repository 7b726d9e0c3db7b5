"""The main text of web pages, found by a conditional random field over text blocks.

A page is a sequence of text blocks, and each is main content or not.  Neighbours tend to
agree, so the labels of a page are decided together: a linear-chain conditional random field
scores every block by the tags and class names around it and by the shape of its text, and
every pair of neighbours by their labels; Viterbi decoding finds the best sequence.

The model is trained on labelled pages, of which at most ``MAX_TRAINING_PAGES`` are used.
Without any, it is trained on the example pages of ``page_layouts``.

Defined cases: a NULL or empty page, or one without main content, has an empty text; tags may
be unclosed; a page may be of any length; repeated rows stay repeated.
"""

from __future__ import annotations

import pyarrow as pa
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmart.llm.page_blocks import Block, page_blocks
from fieldmart.llm.page_layouts import example_pages
from fieldmart.plans.inputs import read_input

MAX_TRAINING_PAGES = 600
TRAINING_STEPS = 200
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-3


def features(block: Block) -> list[str]:
    """What the model sees of a block; never its words."""
    text = block.text
    return [
        "always",
        f"leaf {block.leaf}",
        f"length {min(len(text).bit_length(), 9)}",
        f"linked {round(3 * block.linked)}",
        f"sentence {text[-1] in '.!?…:'}",
        f"rights {'©' in text[:80]}",
        *block.around,
    ]


class MainTextModel:
    """Weights of the field: the score of main content over the rest, by feature."""

    def __init__(self, weights: dict[str, float], agree: np.ndarray) -> None:
        self.weights = weights
        # Scores of a label after another: rows are the earlier label, 1 is main content.
        self.agree = agree.tolist()

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The best sequence of labels, by Viterbi decoding."""
        weight, ((oo, om), (mo, mm)) = self.weights.get, self.agree
        other, main, came_from = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(weight(f, 0.0) for f in features(block))
            if i == 0:
                main = score
                continue
            steps = (main + mo > other + oo, main + mm > other + om)
            other, main = (
                main + mo if steps[0] else other + oo,
                score + (main + mm if steps[1] else other + om),
            )
            came_from.append(steps)
        label, found = main > other, []
        for steps in reversed(came_from):
            found.append(label)
            label = steps[label]
        return [*reversed([*found, label])] if blocks else []

    def text(self, page: str | None) -> str:
        """The main blocks of a page, in order, with an empty line between them."""
        blocks = page_blocks(page or "")
        return "\n\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def train(pages: list[str]) -> MainTextModel:
    """Fit the field to labelled pages by gradient ascent on the likelihood of their labels."""
    sequences = [blocks for page in pages if (blocks := page_blocks(page))]
    known = {f: i for i, f in enumerate(sorted({f for s in sequences for b in s for f in features(b)}))}
    longest = max(map(len, sequences))
    shape = (len(sequences), longest)
    present, truth = np.zeros(shape, dtype=bool), np.zeros(shape, dtype=int)
    rows, columns = [], []
    for i, blocks in enumerate(sequences):
        for j, block in enumerate(blocks):
            present[i, j], truth[i, j] = True, block.main
            hits = [known[f] for f in features(block)]
            columns += hits
            rows += [i * longest + j] * len(hits)
    rows, columns = np.array(rows), np.array(columns)
    both = present[:, 1:] & present[:, :-1]
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (truth[:, :-1][both], truth[:, 1:][both]), 1)

    weights, agree = np.zeros(len(known)), np.zeros((2, 2))
    squares = np.full(len(known) + 4, 1e-8)
    for _ in range(TRAINING_STEPS):
        scores = np.zeros((*shape, 2))
        scores[..., 1] = np.bincount(rows, weights[columns], minlength=present.size).reshape(shape)
        marginals, pairs = expected(scores, agree, present)
        miss = np.where(present, truth - marginals, 0.0).ravel()
        gradient = np.concatenate(
            [np.bincount(columns, miss[rows], minlength=len(known)), (seen_pairs - pairs).ravel()]
        ) - WEIGHT_DECAY * len(sequences) * np.concatenate([weights, agree.ravel()])
        squares += gradient**2
        step = LEARNING_RATE * gradient / np.sqrt(squares) * 3
        weights += step[:-4]
        agree += step[-4:].reshape(2, 2)
    return MainTextModel(dict(zip(known, weights.tolist())), agree)


def expected(scores: np.ndarray, agree: np.ndarray, present: np.ndarray) -> tuple:
    """Forward-backward over all pages at once.

    Returns each block's probability of main content, and the expected number of label pairs.
    """
    length = scores.shape[1]
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for j in range(1, length):
        onward = np.logaddexp.reduce(forward[:, j - 1, :, None] + agree, axis=1) + scores[:, j]
        forward[:, j] = np.where(present[:, j, None], onward, forward[:, j - 1])
    for j in range(length - 2, -1, -1):
        back = np.logaddexp.reduce(agree + (scores + backward)[:, j + 1, None, :], axis=2)
        backward[:, j] = np.where(present[:, j + 1, None], back, 0.0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    marginals = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
    joint = (
        forward[:, :-1, :, None] + agree + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    )
    return marginals, np.exp(joint)[present[:, 1:]].sum(axis=0)


def train_on(labelled: DataFrame | None = None) -> MainTextModel:
    """A model trained on ``labelled(html)``, whose main elements have a ``data-main`` attribute."""
    if labelled is None:
        return train(example_pages(MAX_TRAINING_PAGES))
    return train([r.html for r in labelled.select("html").limit(MAX_TRAINING_PAGES).collect()])


def main_text(html: Column | str, model: MainTextModel) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf(T.StringType())
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(page.as_py()) for page in pages], type=pa.string())

    # Not deterministic for the optimiser only: else each use of the text would extract again.
    return extracted.asNondeterministic()(html)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    pages = read_input(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text("html", train_on()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
