r"""Convert conversations to training examples: token ids and a loss mask.

A turn is formatted as `<turn>ROLE<text>TEXT</turn>`. Roles and texts are encoded separately, and
the three control strings are inserted as reserved ids after the tokenizer's vocabulary. As a
result, no token spans a boundary and content can never produce a control id. Content is also
escaped (`</turn>` becomes `<\/turn>`, and `<\/turn>` becomes `<\\/turn>`), so the decoded text is
as unambiguous as the ids.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.llm.columns import (
    salted_lookup_join,
    apply_in_slices,
    compute_salt,
    sanitize_text,
    with_struct_fields,
)
from pricetrail.llm.piece_models import UnsupportedTokenizerError
from pricetrail.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
    flatten_list_array,
)
from pricetrail.llm.word_encoder import PROBE_TEXT, WordEncoder
from pricetrail.operators.ordered import asc_nulls_last, so_far
from pricetrail.sources.workspace import materialize

CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")

# Conversations over this size, far beyond any context length, are split into parts of about this
# size. The work is distributed across tasks in buckets of `TURNS_PER_TASK` turn numbers.
PART_BYTES = 4 * 1024 * 1024
TURNS_PER_TASK = 1_000

# Per-turn overhead on top of the role and text, so that empty turns also count towards the limit.
_TURN_BYTES = 32


class ChatTemplate:
    """Encodes and decodes Arrow arrays of conversations. Requires a lossless tokenizer."""

    def __init__(
        self, tokenizer_path: str, loss_roles: Sequence[str], learn_turn_end: bool
    ):
        self._encoder = encoder = WordEncoder(tokenizer_path, plain_specials=True)
        if encoder.decode(encoder.encode(pa.array([PROBE_TEXT]))) != [PROBE_TEXT]:
            raise UnsupportedTokenizerError(
                f"{tokenizer_path} doesn't decode to the text it read."
            )
        self.control_ids = tuple(
            range(encoder.vocabulary_size, encoder.vocabulary_size + 3)
        )
        self._loss_roles = list(loss_roles)
        self._learn_turn_end = learn_turn_end

        added_tokens = encoder.tokenizer.get_added_tokens_decoder()
        special_tokens = [token.content for token in added_tokens.values()]
        suffix_pattern = "|".join(
            re.escape(s[1:]) for s in (*CONTROL_STRINGS, *special_tokens) if s[0] == "<"
        )
        self._to_escape = re.compile(rf"<(?=\\*(?:{suffix_pattern}))")
        self._to_unescape = re.compile(rf"<\\(?=\\*(?:{suffix_pattern}))")

    def escape(self, content: str) -> str:
        return self._to_escape.sub(r"<\\", content)

    def unescape(self, content: str) -> str:
        return self._to_unescape.sub("<", content)

    def assemble(self, conversations: pa.ListArray) -> pa.Array:
        """Encode each list of `(role, text)` turns as `ids` and `loss_mask`."""
        turns = conversations.flatten()
        role_ids, role_lengths = self._encode(turns.field("role"))
        text_ids, text_lengths = self._encode(turns.field("text"))
        turn_offsets = lengths_to_offsets(role_lengths + text_lengths + 3)
        turn_starts = turn_offsets[:-1]
        turn_ends = turn_offsets[1:] - 1
        separators = turn_starts + 1 + role_lengths

        ids = np.empty(turn_offsets[-1], np.int32)
        ids[turn_starts], ids[separators], ids[turn_ends] = self.control_ids
        ids[concat_ranges(turn_starts + 1, role_lengths)] = role_ids
        ids[concat_ranges(separators + 1, text_lengths)] = text_ids

        is_loss_turn = np.asarray(
            pc.is_in(turns.field("role"), pa.array(self._loss_roles, pa.string()))
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[separators[is_loss_turn] + 1] += 1
        mask_deltas[turn_ends[is_loss_turn] + self._learn_turn_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        offsets = turn_offsets[
            lengths_to_offsets(conversations.value_lengths().to_numpy())
        ]
        return build_struct_array(
            ids=build_list_array(ids, offsets),
            loss_mask=build_list_array(mask, offsets),
        )

    def _encode(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        escaped = pa.array(map(self.escape, contents.to_pylist()), pa.string())
        ids, offsets = flatten_list_array(self._encoder.encode(escaped))
        return ids, np.diff(offsets)

    def take_apart(self, examples: pa.StructArray) -> pa.Array:
        """Decode `ids` and `loss_mask` into `turns`, `formatted` text and `loss_text`."""
        ids, offsets = flatten_list_array(examples.field("ids"))

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> list[str]:
            span_ids = ids[concat_ranges(starts, ends - starts)]
            return self._encoder.decode(
                build_list_array(span_ids, lengths_to_offsets(ends - starts))
            )

        def unescape_all(contents: list[str]) -> pa.Array:
            return pa.array(map(self.unescape, contents), pa.string())

        def group_by_example(values: pa.Array, positions: np.ndarray) -> pa.ListArray:
            return build_list_array(values, np.searchsorted(positions, offsets))

        turn_starts, separators, turn_ends = (
            np.flatnonzero(ids == control_id) for control_id in self.control_ids
        )
        roles = decode_spans(turn_starts + 1, separators)
        texts = decode_spans(separators + 1, turn_ends)
        formatted_turns = pa.array(
            map("{}".join(CONTROL_STRINGS).format, roles, texts), pa.string()
        )
        mask = flatten_list_array(examples.field("loss_mask"))[0] & (
            ids < self.control_ids[0]
        )
        loss_starts, loss_ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        return build_struct_array(
            turns=group_by_example(
                build_struct_array(role=unescape_all(roles), text=unescape_all(texts)),
                turn_starts,
            ),
            formatted=pc.binary_join(
                group_by_example(formatted_turns, turn_starts), ""
            ),
            loss_text=pc.binary_join(
                group_by_example(
                    unescape_all(decode_spans(loss_starts, loss_ends)), loss_starts
                ),
                "",
            ),
        )


def _gather(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect turns into ordered lists of a bounded size, shuffling each text once."""
    key = F.struct("conv_id")
    turn_bucket = F.floor(F.col("turn") / TURNS_PER_TASK)
    sized_df = turns_df.withColumn(
        "size", F.octet_length("role") + F.octet_length("text") + _TURN_BYTES
    )
    oversized_df = materialize(
        sized_df.groupBy(key.alias("key"))
        .agg(
            F.collect_set(compute_salt(turn_bucket)).alias("salts"),
            F.sum("size").alias("total"),
        )
        .filter(F.col("total") > part_bytes)
    )
    bucketed_df = salted_lookup_join(
        sized_df, key, compute_salt(turn_bucket), oversized_df
    ).withColumns(
        {
            "whole": F.isnull("total"),
            "stretch": F.when(F.isnull("total"), 0).otherwise(turn_bucket),
        }
    )
    partition_cols = ["conv_id", "whole", "stretch"]
    turn_window = Window.partitionBy(*partition_cols).orderBy(
        *asc_nulls_last("turn", "role", "text")
    )
    part_index = F.floor(
        (F.sum("size").over(so_far(turn_window)) - F.col("size")) / part_bytes
    )
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    part_key = F.struct(F.isnull("stretch").alias("unnumbered"), "stretch", "piece")
    return (
        bucketed_df.withColumn("piece", part_index)
        .groupBy(*partition_cols, "piece")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select("conv_id", "whole", part_key.alias("part"), "turns")
    )


class ChatFormat:
    """Formats DataFrames of turns. Broadcasts the tokenizer, whose size is bounded by its vocabulary.

    The loss mask covers the text of `loss_roles` turns, plus their end-of-turn ids if
    `learn_turn_end` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        loss_roles: Sequence[str] = ("assistant",),
        learn_turn_end: bool = False,
    ):
        template = ChatTemplate(tokenizer_path, loss_roles, learn_turn_end)
        self.control_ids = template.control_ids
        self._template = spark.sparkContext.broadcast(template)

    def format(self, turns_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
        """Encode `conv_id, turn, role, text` rows as `conv_id, whole, part, ids, loss_mask`.

        A conversation of up to `part_bytes` becomes one row, flagged `whole`. A larger one is split
        at turn boundaries into rows that sort by `part`. Turns are ordered by number (nulls last),
        then by role and text. Duplicate rows are kept as repeated turns, a null role or text is
        treated as empty, and rows with a null `conv_id` form one conversation. Other columns are
        ignored.
        """
        broadcast_template = self._template
        sanitized_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
        conversations_df = _gather(
            turns_df.select("conv_id", "turn", *sanitized_cols), part_bytes
        )
        encoded = apply_in_slices(
            lambda conversations: broadcast_template.value.assemble(conversations),
            F.col("turns"),
            "ids array<int>, loss_mask array<boolean>",
        )
        # Projecting the two fields separately could make Spark run the encoder once per field.
        return conversations_df.select(
            "conv_id", "whole", "part", F.inline(F.array(encoded))
        )

    def read(self, examples_df: DataFrame) -> DataFrame:
        """Decode `ids` and `loss_mask`, adding `turns`, `formatted` and unescaped `loss_text`."""
        broadcast_template = self._template
        decoded = apply_in_slices(
            lambda batch: broadcast_template.value.take_apart(batch),
            F.struct("ids", "loss_mask"),
            "turns array<struct<role: string, text: string>>, formatted string, loss_text string",
        )
        return with_struct_fields(examples_df, decoded)
