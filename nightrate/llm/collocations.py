"""Mine collocations: phrases whose words occur together far more often than apart.

Only the longest n-gram windows are counted (``word_windows``). A single ROLLUP over their word
columns then derives the counts of all shorter phrases, the unigram counts and the total word count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from nightrate.functions.sql import inline_structs, literal, named_struct
from nightrate.llm.ordering import exclusive_prefix_sums
from nightrate.llm.storage import stored
from nightrate.llm.word_windows import BLOCK_BYTES, PADDING, count_windows, word_columns
from nightrate.operators.columns import aggregate, with_columns, project

UNDETERMINED = "und"
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds and limits for collocation mining.

    Attributes:
        max_words: Maximum phrase length in words; the minimum is two.
        min_count: Minimum number of occurrences for a phrase to be a candidate.
        nested_percent: Drop a candidate if a longer candidate containing it has at least this
            percentage of its count.
        top: Maximum number of phrases returned per language.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("A phrase has two words or more, and occurs once or more")


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top collocations per ``lang``, with their ``rank``, counts and ``score``.

    ``a`` is the count of the ``phrase``, ``l`` and ``r`` are the counts of its left and right parts
    at the lowest-scoring split, and ``n`` is the total word count. The score is a million times
    ``a * a / (l * r)``, floored using exact arithmetic. Ties between splits go to the first.
    Phrases are ranked by descending score, then descending count, then byte order.

    Texts are never truncated, only ASCII letters are lowercased, and phrases never span punctuation
    or line breaks. Null and empty texts contribute nothing, duplicate rows are each counted, and a
    null ``lang`` becomes ``und``. Other columns are ignored, and empty input returns no rows.
    """
    counts = phrase_counts(docs, config, block_bytes)
    candidates = project(
        counts.filter("n_words > 1"), "lang", "phrase", "n_words", a="f"
    )
    candidates = with_columns(candidates, words="split(phrase, ' ')")
    scored = _find_weakest_splits(_drop_nested_phrases(candidates, config), counts)

    sort_keys = [desc("score"), desc("a"), "phrase"]
    numbered = exclusive_prefix_sums(
        stored(scored), sort_keys, within=["lang"], n_better="1L"
    )
    ranked = with_columns(
        numbered.filter(f"n_better < {config.top}"), rank="n_better + 1"
    )
    totals = project(counts.filter("n_words = 0"), "lang", n="f")
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def phrase_counts(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang``, with its length ``n_words`` and count ``f``.

    Overlapping occurrences are counted. The empty phrase holds the language's total word count.
    """
    texts = project(
        docs, "text", group=f"coalesce(string(lang), {literal(UNDETERMINED)})"
    )
    windows = count_windows(texts, config.max_words, config.min_count, block_bytes)
    word_cols = word_columns(config.max_words)
    prefix_counts = windows.rollup("group", *word_cols).agg(F.sum("n").alias("f"))
    # This predicate uses only grouping columns, so Spark drops padded prefixes before aggregating.
    is_unpadded = " AND ".join(
        f"NOT {column} <=> {literal(PADDING)}" for column in word_cols
    )
    phrases = project(
        prefix_counts.filter(
            f"group IS NOT NULL AND {is_unpadded} AND f >= {config.min_count}"
        ),
        lang="group",
        phrase=f"concat_ws(' ', {', '.join(word_cols)})",
        n_words=" + ".join(f"int({column} IS NOT NULL)" for column in word_cols),
        f="f",
    )
    return stored(phrases)


def _drop_nested_phrases(candidates: DataFrame, config: CollocationConfig) -> DataFrame:
    spans = [
        named_struct(start=str(start), size=str(size))
        for size in range(2, config.max_words + 1)
        for start in range(config.max_words - size + 1)
    ]
    subphrases = candidates.selectExpr("*", inline_structs(spans))
    subphrases = subphrases.filter("size < n_words AND start + size <= n_words")
    subphrases = with_columns(
        subphrases, phrase="array_join(slice(words, start + 1, size), ' ')"
    )
    enclosing_counts = aggregate(subphrases, "lang", "phrase", longer="max(a)")
    is_nested = f"100 * longer >= {config.nested_percent} * a"
    return candidates.join(enclosing_counts, ["lang", "phrase"], "left").filter(
        f"({is_nested}) IS NOT TRUE"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each candidate.

    Both parts occur at least as often as the candidate, so they are always present in ``counts``.
    """
    splits = with_columns(candidates, k="explode(sequence(1, n_words - 1))")
    for count_col, slice_expr in (
        ("l", "slice(words, 1, k)"),
        ("r", "slice(words, k + 1, n_words)"),
    ):
        part_counts = project(counts, "lang", part="phrase", **{count_col: "f"})
        splits = with_columns(splits, part=f"array_join({slice_expr}, ' ')").join(
            part_counts, ["lang", "part"]
        )
    score_expr = (
        f"CAST(a AS DECIMAL(19)) * a * {SCORE_SCALE} div (CAST(l AS DECIMAL(19)) * r)"
    )
    min_split_expr = f"min(struct({score_expr} AS score, k, l, r))"
    return (
        aggregate(splits, "lang", "phrase", "a", cut=min_split_expr)
        .select("*", "cut.*")
        .drop("cut")
    )
