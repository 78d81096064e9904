"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Matching pairs are found by traversing two signature trees together (``signature_tree``). A single
tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes saturate.
The corpus is therefore split into blocks that cover every matching pair, and the trees are built
over tiles of those blocks.

Blocking uses prefix filtering: under a global shingle ordering, two matching sets must share one
of the first ``size - min_overlap + 1`` shingles of each. Ordering the rarest shingles first keeps
boilerplate out of the prefixes, so most documents share no prefix key with any other document.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct

from nightrate.llm.batches import map_texts
from nightrate.llm.copies import (
    attach_text,
    profile_distinct_texts,
    text_digest,
    with_digest,
)
from nightrate.llm.shingles import SHINGLE_WORDS, Shingler, word_hashes
from nightrate.llm.signature_tree import possible_pairs
from nightrate.llm.storage import stored
from nightrate.llm.summaries import join_summary
from nightrate.llm.tiles import (
    IS_FIRST_BLOCK,
    TILE_SHINGLES,
    JaccardVerifier,
    candidate_blocks,
)
from nightrate.operators.columns import aggregate, with_columns, project

# Neither setting affects results. SPARE_SHARE is the fraction of shingles counted beyond what an
# average prefix needs. RARE_TEXTS is the maximum document frequency of a rare shingle.
SPARE_SHARE = 0.08
RARE_TEXTS = 64


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked when the Jaccard similarity of their shingles is at least ``percent``
    percent. Each connected component is identified by its smallest id, which is null only if all
    its ids are null. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts without words have no links. Duplicate rows are linked to each other; rows that
    only share an id are not. Other columns are ignored. Shingles are compared by their 64-bit
    hashes. Texts are never truncated, and empty input returns no rows.
    """
    texts = _group_texts(docs, percent, shingle_words, tile_shingles, count_links=True)
    return project(
        with_digest(docs).join(texts, "digest"),
        "doc_id",
        n_shingles="size",
        component_id="IF(size = 0, doc_id, head.first_id)",
        n_links="IF(size = 0, 0, n_links + n_copies - 1)",
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` component.

    All columns are preserved. Null ids sort last, and ties are broken arbitrarily. Rows without
    words are kept, deduplicated by id and text.
    """
    texts = _group_texts(docs, percent, shingle_words, tile_shingles, count_links=False)
    representatives = texts.filter("size > 0 AND digest = head.digest")
    empty_docs = with_digest(docs).join(texts.filter("size = 0"), "digest")
    retained_keys = project(representatives, "digest", doc_id="first_id").union(
        empty_docs.select("digest", "doc_id")
    )

    # Deduplicate and join on the same key so that texts are shuffled only once.
    key = struct(
        text_digest().alias("digest"), col("doc_id").cast("bigint").alias("doc_id")
    )
    deduplicated = docs.select(
        key.alias("key"), struct(docs["*"]).alias("row")
    ).dropDuplicates(["key"])
    return deduplicated.join(
        project(retained_keys, key="struct(digest, doc_id)"), "key", "semi"
    ).select("row.*")


def _group_texts(
    docs: DataFrame,
    percent: int,
    shingle_words: int,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each distinct text with its representative (``head``) and, if counted, ``n_links``."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    shingler = Shingler(shingle_words)
    hash_cutoff = min(int((0.5 - percent / 100 + SPARE_SHARE) * 2**64), 2**63 - 1)

    def sample_shingles(text: str) -> tuple:
        shingles = shingler.shingles(word_hashes(text))
        return len(shingles), shingles[shingles <= hash_cutoff]

    def compute_shingle_sets(selected: DataFrame) -> DataFrame:
        return map_texts(
            attach_text(selected, docs),
            lambda batch: [(shingler.shingles(word_hashes(text)),) for text in batch],
            "shingles array<bigint>",
            keep=["node", "size"],
        )

    sampled = profile_distinct_texts(
        docs, sample_shingles, "size bigint, shingles array<bigint>"
    )
    sampled = sampled.withColumnRenamed("text_no", "node")
    texts = sampled.drop("shingles")

    # Low-hash shingles sort first, so only those need counting. A text is unresolved if its prefix
    # extends past its rare sampled shingles; a second pass counts all shingles of such texts.
    # The first pass finds pairs with at least one resolved text, and the second finds the rest.
    first_pass = stored(_find_shared_prefix_keys(sampled, percent))
    undersampled = sampled.filter(
        f"size > 0 AND size(shingles) < {_prefix_length(percent)}"
    )
    frequent_keys = first_pass.filter(f"n_texts > {RARE_TEXTS}")
    unresolved = texts.join(
        undersampled.select("node").union(frequent_keys.select("node")).distinct(),
        "node",
    )
    second_pass = stored(
        _find_shared_prefix_keys(
            stored(compute_shingle_sets(stored(unresolved))), percent
        )
    )
    blocks = candidate_blocks(
        first_pass.filter(f"n_texts <= {RARE_TEXTS}").union(second_pass)
    )

    block_assignments = stored(texts.join(blocks, "node"))
    candidates = block_assignments.filter(IS_FIRST_BLOCK).drop("block", "blocks")
    find_candidate_pairs = partial(possible_pairs, percent=percent)
    verifier = JaccardVerifier(
        compute_shingle_sets(candidates).drop("size"),
        find_candidate_pairs,
        percent,
        tile_shingles,
    )
    block_nodes = block_assignments.select(
        "node", "block", "blocks", "size", "n_copies"
    )
    if count_links:
        components = verifier.count_links(block_nodes)
    else:
        components = with_columns(verifier.components(block_nodes), n_links="0L")

    components = stored(candidates.join(components, "node"))
    sort_key = "struct(first_id IS NULL AS no_id, first_id, digest)"
    representatives = aggregate(components, "component", head=f"min({sort_key})")
    grouped_nodes = join_summary(components, representatives, "component").select(
        "node", "head", "n_links"
    )
    return project(
        texts.join(grouped_nodes, "node", "left"),
        "digest",
        "first_id",
        "n_copies",
        "size",
        head=f"coalesce(head, {sort_key})",
        n_links="coalesce(n_links, 0)",
    )


def _prefix_length(percent: int) -> str:
    return f"(size - (size * {percent} + 99) div 100 + 1)"


def _find_shared_prefix_keys(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node``, ``key`` and ``n_texts`` for prefix shingles that occur in multiple texts.

    The listed ``shingles`` lead the global ordering, rarest first. The prefix is found by dropping
    the most frequent of them, so shingles unique to one text do not need to be ranked.
    """
    surplus_expr = f"size(shingles) - {_prefix_length(percent)}"
    postings = project(shingle_sets, "node", key="explode(shingles)")
    doc_frequencies = aggregate(postings, "key", n_texts="count(*)").filter(
        "n_texts > 1"
    )
    shared = join_summary(postings, doc_frequencies, "key")
    shared = shared.join(project(shingle_sets, "node", surplus=surplus_expr), "node")
    frequency_window = Window.partitionBy("node").orderBy(desc("n_texts"), "key")
    ranked = shared.withColumn("rank", row_number().over(frequency_window))
    return ranked.filter("rank > surplus").select("node", "key", "n_texts")
