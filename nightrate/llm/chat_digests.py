"""Digests of formatted conversations, used to verify that formatting is lossless."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, length, raise_error

from nightrate.llm.chat_template import ChatTemplate
from nightrate.operators.columns import aggregate


def compute_output_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and hashes of the turns and the text under the loss mask, per ``conv_id``.

    ``formatted_df`` is the output of ``format_turns`` for each ``part`` of a conversation. An
    unreadable part fails the job, since skipping it would produce an incorrect digest.
    """
    error_message = format_string(
        "Part %s of conversation %s is unreadable", "part", "conv_id"
    )
    formatted = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        template.read_turns(formatted).alias("turns"),
        template.trained_text(formatted, col("loss_spans")).alias("loss"),
        coalesce(length(formatted), raise_error(error_message)).alias("n_chars"),
    )
    # SHA-256 hashes of parts cannot be merged, so this is the only step needing whole conversations.
    conversations_df = aggregate(
        parsed_df,
        "conv_id",
        parts="sort_array(collect_list(struct(part, turns, loss)))",
        n_turns="sum(size(turns))",
        loss_chars="sum(length(loss))",
        formatted_chars="sum(n_chars)",
    )
    lines = r"transform(flatten(parts.turns), t -> concat(t.role, '\n', t.text, '\n'))"
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        f"sha2(array_join({lines}, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
