"""Line-first cleaning: drop lines that fail a rule, then documents that lose too much.

Every line of a text is judged on its own.  A line fails when it is

* navigation: items set apart by ``|``, ``>``, ``»``, ``·`` or ``•``, or a lone menu word;
* boilerplate: a cookie, script, log-in or rights notice, but not prose that mentions one;
* badly punctuated: many words carry noise marks (``***``, ``$$$``, ``!!``), or a line of
  several words holds no finished sentence.  A paragraph that is wrapped over several lines
  is judged as one line, and one that only breaks off at its end stays whole.

The failing lines are removed.  A document is kept when it has enough words, does not
repeat itself and keeps most of its text.

Defined cases: a NULL, empty or blank text has no words and is not kept; a text may be
of any length; repeated documents are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fieldmart.llm.storage import free_name
from fieldmart.plans.inputs import read_input

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CLOSING_MARKS = tuple(".!?…:;\"'”’»)]}*。！？।॥؟۔")
# The end of a sentence inside a line; the dot after a single letter belongs to an initial.
SENTENCE_END = re.compile(r"""(?:(?<!\b\w)\.|[!?…])["'”’»)\]]*+(?=\s|$)|[。！？।॥؟۔]""")
# Words up to the last such end that make a finished sentence rather than an abbreviation.
MIN_FINISHED_WORDS = 3
# Characters of the widest line that may go on in the next one.
WIDEST_WRAPPED = 200

# Marks that set menu items apart, and doubled marks that only noise carries.
SEPARATORS = (" | ", " > ", " » ", " · ", " • ")
NOISE_MARKS = ("!!", "??", "##", "**", "$$", "%%", "&&", "==", "~~", "^^")
# Lines that are one of these are menu entries.
MENU_WORDS = frozenset(
    ["home", "menu", "search", "log in", "login", "sign in", "sign up", "register", "next",
     "previous", "back to top", "contact us", "about us", "read more", "share", "sitemap"]
)
# Phrases of notices that sites put on every page.
NOTICES = (
    "use cookies", "uses cookies", "accept cookies", "our cookies", "cookie policy",
    "cookie settings", "enable javascript", "all rights reserved", "terms of use",
    "terms of service", "privacy policy", "subscribe to our", "sign up for our newsletter",
    "lorem ipsum", "dolor sit amet", "ut enim ad minim", "duis aute irure", "excepteur sint",
)
# A line of so many words that holds a notice phrase is a notice.
MAX_NOTICE_WORDS = 20


JUDGED = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("lost_chars", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def holds_sentence(line: str) -> bool:
    """Whether a line is closed at its end or has a finished sentence before it."""
    if line.rstrip().endswith(CLOSING_MARKS):
        return True
    end = 0
    for mark in SENTENCE_END.finditer(line):
        end = mark.end()
    finished = line[:end]
    return len(finished.split()) >= MIN_FINISHED_WORDS or 2 * end > len(line)


def is_notice(line: str) -> bool:
    """Whether a line is short and holds a notice phrase, or mostly sentences that hold one."""
    lowered = line.lower()
    if not any(notice in lowered for notice in NOTICES):
        return False
    if len(line.split()) <= MAX_NOTICE_WORDS:
        return True
    start = in_notices = 0
    for end in [m.end() for m in SENTENCE_END.finditer(lowered)] + [len(lowered)]:
        sentence = lowered[start:end]
        if any(notice in sentence for notice in NOTICES):
            in_notices += len(sentence)
        start = end
    return 2 * in_notices > len(lowered)


def goes_on(line: str, following: str, width: int) -> bool:
    """Whether a sentence of ``line`` is wrapped into the line ``following``.

    Either that line starts in lower case, or its first word had no room in ``width``.
    """
    line = line.rstrip()
    if len(line) > WIDEST_WRAPPED or line.endswith(CLOSING_MARKS):
        return False
    first = following.split(maxsplit=1)[0]
    return first[0].islower() or len(line) + 1 + len(first) > width


def paragraphs(lines: list[str]) -> list[list[str]]:
    """Neighbouring lines without a blank one between, grouped where a sentence goes on."""
    width = max((len(line.rstrip()) for line in lines), default=0)
    groups: list[list[str]] = []
    for line in lines:
        if groups and goes_on(groups[-1][-1], line, width):
            groups[-1].append(line)
        else:
            groups.append([line])
    return groups


def failed_marks(line: str, n_words: int) -> str | None:
    """The rule on menus and noise marks that a line of ``n_words`` words fails."""
    if 4 * sum(map(line.count, SEPARATORS)) >= max(n_words, 4):
        return "navigation"
    lowered = line.lower()
    if n_words <= 3 and lowered.strip(" .:\t\r") in MENU_WORDS:
        return "navigation"
    if 4 * sum(map(line.count, NOISE_MARKS)) >= max(n_words, 4):
        return "punctuation"
    return None


def failed_wording(paragraph: str) -> str | None:
    """The rule on notices and sentences that a paragraph, joined to one line, fails."""
    if is_notice(paragraph):
        return "boilerplate"
    if len(paragraph.split()) >= 5 and not holds_sentence(paragraph):
        return "punctuation"
    return None


def passing_lines(lines: list[str]) -> list[bool]:
    """For each line of a text whether it stays; blank lines do."""
    stays = [True] * len(lines)
    block: list[int] = []

    def judge_block() -> None:
        at = 0
        for group in paragraphs([lines[i] for i in block]):
            if failed_wording(" ".join(group) if len(group) > 1 else group[0]):
                for i in block[at : at + len(group)]:
                    stays[i] = False
            at += len(group)
        block.clear()

    for i, line in enumerate(lines):
        if not line.strip():
            judge_block()
        elif failed_marks(line, len(line.split())):
            stays[i] = False
            judge_block()
        else:
            block.append(i)
    judge_block()
    return stays


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a window of three words that occurs at least twice among ``words``."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    kinds = len(numbers)
    if kinds < 2_000_000:
        windows = (ids[:-2] * kinds + ids[1:-1]) * kinds + ids[2:]
    else:  # three such numbers no longer fit 63 bits, so number the pairs first
        pairs = np.unique(ids[:-1] * kinds + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * kinds + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def judge_text(text: str | None) -> dict:
    """Counts over the whole text, the text without failing lines, and the verdict."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    word_chars = len(text) - sum(map(text.count, SPACES))
    seen: set[str] = set()
    kept_lines, n_dup_lines, lost = [], 0, 0
    lines = text.split("\n")
    for line, stays in zip(lines, passing_lines(lines)):
        if line.strip(SPACES):
            n_dup_lines += line in seen
            seen.add(line)
        if stays:
            kept_lines.append(line)
        else:
            lost += len(line) - sum(map(line.count, SPACES))
    repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeated,
        "lost_chars": lost,
        "base_failed": base_failed,
        "kept": not base_failed and 100 * lost <= MAX_LOST_PERCENT * word_chars,
        "clean_text": "\n".join(kept_lines) if lost else text,
    }


@F.arrow_udf(JUDGED)
def _judged(texts: pa.Array) -> pa.Array:
    return pa.array([judge_text(t.as_py()) for t in texts], type=to_arrow_type(JUDGED))


# Not deterministic for the optimiser only: else a filter on the verdict would judge twice.
_judged_once = _judged.asNondeterministic()


def judge(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: counts, verdict and cleaned text per document."""
    return docs.withColumn(into, _judged_once(F.col(text)))


def keep_clean(docs: DataFrame) -> DataFrame:
    """Documents that pass, without their failing lines, in the columns of ``docs``.

    ``n_chars``, where there is such a column, is set to the length of the cleaned text.
    """
    verdict = free_name(docs, "quality")
    judged = judge(docs, into=verdict).where(F.col(f"{verdict}.kept"))
    changed = {"text": F.col(f"{verdict}.clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(f"{verdict}.clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.withColumns(changed).select(docs.columns)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs).select(
        "doc_id",
        "quality.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.n_dup_lines",
        "quality.n_repeat_words",
        "quality.base_failed",
        "quality.kept",
        "quality.lost_chars",
    )
