"""Build training examples from conversations: one per assistant turn, with all earlier turns as context.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a backslash between
every ``<`` and the ``|`` that follows it (after any existing backslashes), which prevents marker injection and is
reversible. Roles are percent-encoded for the same reason. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from churnworks.llm.columns import or_empty, get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted transcript back into an array of ``(role, text)`` turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        role_and_text = split(substr(formatted_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask of a ``build_prefix_examples`` row."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))


def _build_transcripts(
    turns: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Aggregate each conversation into a formatted ``transcript`` and its ``targets``, the turns that end an example."""
    role, text = or_empty("role"), or_empty("text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_text = concat(
        lit(TURN_START),
        url_encode("role"),
        lit("\n"),
        escape(col("text")),
        lit(TURN_END),
    )
    numbered_turns = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    ).select(
        "conv_id",
        turn_text.alias("block"),
        (col("role") == trained_role).alias("trained"),
        when(col("role") == trained_role, length(escape(col("text"))))
        .otherwise(0)
        .alias("loss_length"),
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(turn_text))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        lead("role").over(turn_window).isNull().alias("is_last"),
    )
    is_target = col("trained") | (col("is_last") & lit(keep_unanswered))
    target = when(is_target, struct("n_turns", "end", "loss_length", "is_last"))
    return numbered_turns.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "block")))["block"], ""
        ).alias("transcript"),
        sort_array(collect_list(target)).alias("targets"),
    )


def _distribute_targets(transcripts: DataFrame) -> DataFrame:
    """Split each conversation's n targets across about sqrt(n) tasks to balance shuffle size and per-task work."""
    chunk_size = ceil(sqrt(size("targets"))).cast("int")
    chunks = transcripts.withColumn(
        "first", explode(sequence(lit(1), size("targets"), chunk_size))
    )
    chunks = chunks.withColumn("targets", F.slice("targets", col("first"), chunk_size))
    chunks = chunks.withColumn(
        "transcript", left("transcript", element_at("targets", -1)["end"])
    )
    return chunks.repartition(
        get_shuffle_partitions(transcripts.sparkSession), "conv_id", "first"
    ).drop("first")


def build_prefix_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    task_chars: int = 4_000_000,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one example per ``trained_role`` turn.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` of the first ``n_turns`` turns, ``is_last``
    (true if no turns follow), and a loss mask: ``loss_length`` code points from the zero-based ``loss_start``,
    covering exactly the last turn's text. Turns after the last reply contribute no loss and are dropped, unless
    ``keep_unanswered`` is set, which emits them in a final example with an empty mask.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped. Other columns
    are ignored, and empty input produces no examples.

    Each conversation is collected into a single row, which its last example requires anyway. Output size is
    quadratic in conversation length, so conversations whose examples could exceed ``task_chars`` are split across
    several tasks.
    """
    transcripts = _build_transcripts(
        turns.where(col("conv_id").isNotNull()), trained_role, keep_unanswered
    )
    is_large = size("targets").cast("long") * length("transcript") > task_chars
    balanced = transcripts.where(~is_large).unionByName(
        _distribute_targets(transcripts.where(is_large))
    )
    return balanced.select("conv_id", "transcript", inline("targets")).select(
        "conv_id",
        "n_turns",
        "is_last",
        left("transcript", col("end")).alias("text"),
        (col("end") - len(TURN_END) - col("loss_length")).alias("loss_start"),
        "loss_length",
    )
