"""Convert multi-party conversations into one training example per participant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwood.operators.totals import with_running_totals

ASSISTANT = "assistant"
SYSTEM = "system"
UNNAMED = "unknown"

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Approximate length of a turn's special tokens and header, excluding its speaker and text.
_TURN_OVERHEAD_CHARS = 32

_MAX_TURN = (1 << 63) - 1

_TURN_SORT_COLUMNS = ["turn", "speaker", "text_hash"]


def render_perspectives(
    conversations: DataFrame,
    speaker_column: str = "role",
    max_characters: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    The input has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_column``. Other
    participants appear as ``user name=...``; ``system`` appears in every perspective but has none
    of its own. The result has ``conv_id``, ``part``, ``speaker``, ``n_turns``, the ChatML ``text``,
    and the loss ``mask``: half-open code point ranges covering the participant's own messages,
    including their end tokens.

    By default, each perspective contains the whole conversation as part 0, regardless of length. If
    ``max_characters`` is set, conversations are split at turn boundaries into numbered parts of
    about that size, each rendered for the speakers in it. No turn is truncated or dropped.

    Turns are ordered by number (nulls last), then by speaker and text hash. Rows are deduplicated
    on all four input columns. A null speaker becomes ``unknown``, a null text becomes empty, and
    rows with a null ``conv_id`` form one conversation. Special tokens in a text or name are escaped
    with a space after their ``<`` to prevent turn injection. Other columns are ignored, and empty
    input produces empty output.
    """
    speaker_name = F.regexp_replace(
        F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNNAMED)), r"\R", " "
    )
    turns = conversations.select(
        # Wrap the id in a struct to make grouping and joins null-safe.
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        _escape_special_tokens(speaker_name).alias("speaker"),
        _escape_special_tokens(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))

    group_columns = ["conversation"]
    part = F.lit(0).cast("long")
    if max_characters is not None:
        turns = _with_part_numbers(turns, max_characters)
        group_columns = [*group_columns, "part"]
        part = F.col("part")

    # Compute each turn's end offset as if no speaker were the assistant. The deduplication,
    # window and aggregation share a single shuffle.
    turn_window = Window.partitionBy(*group_columns).orderBy(
        *_TURN_SORT_COLUMNS, "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    message_length = F.length(
        _format_message(_format_role(F.col("speaker")), F.col("text"))
    )
    turns_with_offsets = (
        turns.repartition(*group_columns)
        .distinct()
        .withColumn("end", F.sum(message_length).over(cumulative_window))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "speaker", "text")))
    dialogues = turns_with_offsets.groupBy(*group_columns).agg(
        sorted_turns.alias("turns")
    )

    perspectives = dialogues.withColumn(
        "speaker", F.explode(F.array_remove(F.array_distinct("turns.speaker"), SYSTEM))
    )
    return perspectives.select(
        "conversation.conv_id",
        part.alias("part"),
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        _build_loss_mask(F.col("turns")).alias("mask"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _with_part_numbers(turns: DataFrame, max_characters: int) -> DataFrame:
    """Assign each turn a ``part`` number based on the total size of the preceding turns."""
    size = F.length("speaker") + F.length("text") + _TURN_OVERHEAD_CHARS
    turn_sizes = turns.select(
        "conversation", *_TURN_SORT_COLUMNS, size.alias("size")
    ).distinct()
    running_totals = with_running_totals(
        turn_sizes, ["conversation"], _TURN_SORT_COLUMNS, {"so_far": F.col("size")}
    )
    part = F.floor((F.col("so_far") - F.col("size")) / max_characters).alias("part")
    return turns.join(
        running_totals.select("conversation", *_TURN_SORT_COLUMNS, part),
        ["conversation", *_TURN_SORT_COLUMNS],
    )


def _format_role(speaker: Column) -> Column:
    """Return the ChatML role for a speaker who is not the assistant."""
    return F.when(speaker == SYSTEM, SYSTEM).otherwise(
        F.concat(F.lit("user name="), speaker)
    )


def _format_message(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n"))


def _is_assistant_turn(turn: Column) -> Column:
    return turn["speaker"] == F.col("speaker")


def _render_turn(turn: Column) -> Column:
    return _format_message(
        F.when(_is_assistant_turn(turn), ASSISTANT).otherwise(
            _format_role(turn["speaker"])
        ),
        turn["text"],
    )


def _build_loss_mask(turns: Column) -> Column:
    """Compute the spans of the assistant's messages.

    One pass is enough because each assistant header shifts later offsets by the same amount.
    """
    header_length_diff = F.length(_format_role(F.col("speaker"))) - len(ASSISTANT)

    def build_span(turn: Column, index: Column) -> Column:
        end = (turn["end"] - 1 - (index + 1) * header_length_diff).cast("int")
        start = end - len(TURN_END) - F.length(turn["text"])
        return F.struct(start.alias("start"), end.alias("end"))

    return F.transform(F.filter(turns, _is_assistant_turn), build_span)
