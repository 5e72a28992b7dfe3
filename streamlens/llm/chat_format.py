r"""Formatting conversations as training windows within a token budget, with built-in functions only.

A turn is written as `<s>[INST]role[/INST]text</s>`. Where a role or text has one of these four control strings, a
backslash goes after its first character, as in `<\/s>`, and one more where backslashes are already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from streamlens.llm import corpus
from streamlens.operators.ordered import (
    Ordering,
    Scan,
    apply_in_key_order,
    running,
    total,
)

_OPEN = "<s>[INST]"
_AFTER_ROLE = "[/INST]"
_CLOSE = "</s>"
_MARKER_TOKENS = 4
_CONTROL_START_PATTERN = r"(<(?=\\*+/?s>)|\[(?=\\*+/?INST\]))"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_TURNS_PER_SLICE = 1024


def escape(text: Column) -> Column:
    """`text` without any control string."""
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def estimate_tokens(text: Column) -> Column:
    """A token count without a vocabulary: one for up to six letters, up to three digits, or any other mark."""
    return regexp_count(text, lit(r"\p{L}{1,6}|\p{N}{1,3}|[^ \p{L}\p{N}]"))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Cut rows of `conv_id, turn, role, text` into windows of whole turns and at most `budget` tokens.

    A system turn that opens a conversation opens each of its windows. Then come the turns that ended the previous
    window, as far as they fit `history` tokens and the budget, and then the window's own turns. The loss covers the
    assistant texts among those only, so each is a target once.

    Returns `conv_id, first_turn, text, loss_spans, n_context, n_tokens, over_budget`. `first_turn` is the position of
    the window's first own turn, `n_context` the number of turns before it, and `loss_spans` count code points. No text
    is ever cut: a window is `over_budget` if it has one own turn and that does not fit beside the system turn.

    Null texts and roles are empty. Turns without a number come last, ties are ordered by role and text, and a repeated
    row is another turn. Rows without a conversation are left out, other columns are ignored, and an empty table gives
    no rows.
    """
    if not 0 <= history < budget:
        raise ValueError("The history must be shorter than the budget.")
    role = corpus.null_to_empty("role")
    text = corpus.null_to_empty("text")
    measured = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (count_tokens(escape(role)) + count_tokens(escape(text)) + _MARKER_TOKENS)
        .cast("long")
        .alias("tokens"),
    )

    def windows(part: DataFrame, ordering: Ordering) -> DataFrame:
        return _with_history(
            _group_into_spans(_with_prefix_sums(part, ordering), budget, history),
            budget,
            history,
        )

    # An ordinary conversation is shuffled once. A very long one is summed in slices, and its windows are spread.
    turn_slice = coalesce(floor(col("turn") / _TURNS_PER_SLICE), lit(2**62))
    return _render_windows(
        apply_in_key_order(
            measured, Ordering(["conv_id"], _TURN_ORDER, turn_slice), windows
        ),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add `turns`, the role and text of each own turn, and `targets`, the texts under the loss, both unescaped."""
    written = split("text", _CLOSE)
    own = F.slice(written, col("n_context") + 1, size(written) - col("n_context") - 1)

    def parsed(turn: Column) -> Column:
        role = substring_index(substring_index(turn, _AFTER_ROLE, 1), _OPEN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, _AFTER_ROLE, -1)).alias("text"),
        )

    def target(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    return windows.withColumns(
        {"turns": transform(own, parsed), "targets": transform("loss_spans", target)}
    )


def _build_turn_struct(position: Column, end: Column, row: Column) -> Column:
    escaped = (escape(row[name]).alias(name) for name in ("role", "text"))
    return struct(
        position.alias("position"),
        end.alias("end"),
        row["tokens"].alias("tokens"),
        *escaped,
    )


def _with_prefix_sums(turns: DataFrame, ordering: Ordering) -> DataFrame:
    """Add `position`, the conversation's `system` turn, and `end`: the tokens up to here, without the system turn's."""
    system_text = when(col("role") == "system", col("text")).alias("text")
    first_turn = Scan(
        struct("unnumbered", "turn", "role", system_text, "tokens"), F.min
    )
    summed = running(
        turns,
        ordering,
        position=total(lit(1)),
        end=total(col("tokens")),
        opening=first_turn,
    )
    zero = lit(0).cast("long")
    opened = summed.withColumn(
        "system",
        when(
            col("opening.role") == "system",
            _build_turn_struct(zero, zero, col("opening")),
        ),
    )
    return opened.withColumns(
        {"position": col("position") - 1, "end": col("end") - _system_tokens()}
    )


def _system_tokens() -> Column:
    return coalesce("system.tokens", lit(0))


def _group_into_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group the turns that end in one stride of the prefix sums.

    A stride is the room of a window less an overlap. A turn that reaches further back than that stands alone.
    """
    room = greatest(budget - _system_tokens(), lit(1))
    overlap = least(lit(history), floor(room / 2))
    stride = room - overlap
    start = col("end") - col("tokens")
    cell = greatest(floor((col("end") - overlap - 1) / stride), lit(0))
    span = (
        when(start <= 0, 0)
        .when(start < cell * stride, 2 * cell - 1)
        .otherwise(2 * cell)
    )
    turn = _build_turn_struct(
        col("position"), col("end"), struct("role", "text", "tokens")
    )
    return turns.groupBy("conv_id", span.alias("span")).agg(
        sort_array(collect_list(turn)).alias("turns"), first("system").alias("system")
    )


def _sum_tokens(turns: Column | str) -> Column:
    return aggregate(
        turns, lit(0).cast("long"), lambda total, turn: total + turn.tokens
    )


def _take_last_turns(turns: str, tokens: Column) -> Column:
    """The turns at the end of a list that fit `tokens`, without the system turn, which ends at zero."""
    earliest = greatest(try_element_at(turns, lit(-1))["end"] - tokens, lit(0))
    return F.filter(turns, lambda turn: turn["end"] - turn.tokens >= earliest)


def _with_history(spans: DataFrame, budget: int, history: int) -> DataFrame:
    """Add `context`. Each span addresses its last turns to the position at which the next one begins."""
    is_tail, turns = col("is_tail"), col("turns")
    addressed = spans.withColumn("is_tail", explode(lit([False, True]))).select(
        "conv_id",
        (turns[0].position + when(is_tail, size(turns)).otherwise(0)).alias(
            "first_turn"
        ),
        when(~is_tail, turns).alias("own"),
        when(is_tail, _take_last_turns("turns", lit(history))).alias("tail"),
        when(is_tail, col("system")).alias("system"),
    )
    parts = (
        first(name, ignorenulls=True).alias(name) for name in ("own", "tail", "system")
    )
    met = (
        addressed.groupBy("conv_id", "first_turn")
        .agg(*parts)
        .filter(col("own").isNotNull())
    )
    opening = array_compact(array("system"))
    repeated = _take_last_turns("tail", budget - _system_tokens() - _sum_tokens("own"))
    return met.withColumn("context", coalesce(concat(opening, repeated), opening))


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def written(turn: Column) -> Column:
        return concat(lit(_OPEN), turn.role, lit(_AFTER_ROLE), turn.text, lit(_CLOSE))

    def loss_span(turn: Column, number: Column) -> Column:
        up_to_here = F.slice("lengths", 1, col("n_context") + number + 1)
        end = aggregate(up_to_here, lit(0), lambda total, length: total + length) - len(
            _CLOSE
        )
        return when(
            turn.role == "assistant",
            struct((end - F.length(turn.text)).alias("start"), end.alias("end")),
        )

    turns = concat("context", "own")
    laid_out = windows.withColumns(
        {
            "written": transform(turns, written),
            "n_context": size("context"),
            "n_tokens": _sum_tokens(turns),
        }
    )
    # As a generator's output the lengths are counted once, and not again for each turn.
    lengths = explode(array(transform("written", lambda turn: F.length(turn))))
    return laid_out.withColumn("lengths", lengths).select(
        "conv_id",
        "first_turn",
        array_join("written", "").alias("text"),
        array_compact(transform("own", loss_span)).alias("loss_spans"),
        "n_context",
        "n_tokens",
        (col("n_tokens") > budget).alias("over_budget"),
    )
