"""Format conversations for training using only DataFrame operations.

A template's state machine is compiled to a literal transition table and evaluated by folding over each
conversation's turns. Each transition validates the turn's order and provides its opening and closing markers.
Conversation text is shuffled once.

Conversations too large for one row are split into chunks. Each chunk computes its end state for every possible
start state, and composing these mappings gives its actual start state, so no task needs the whole conversation.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from keepline.llm.chat_templates import LLAMA2_TEMPLATE, ChatTemplate
from keepline.llm.tables import materialize_table
from keepline.operators.ordered import add_running_aggregates

PART_BYTES = 4 << 20
MAX_PART_TURNS = 1024
VALID = "valid"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text_start", "text_hash")
_NUM_SALTS = 64


class _StateMachine:
    """A template's states encoded as integers. Each state has a second copy that records an out-of-order turn."""

    def __init__(self, template: ChatTemplate) -> None:
        self.template, states = template, template.states
        transitions = {
            (transition.state, transition.role): transition
            for transition in template.moves
        }

        def build_entry(state_id: int, role: str | None) -> dict:
            out_of_order, state = divmod(state_id, len(states))
            if (transition := transitions.get((states[state], role))) is None:
                return {"then": len(states) + state}
            next_state = out_of_order * len(states) + states.index(transition.then)
            return {
                "then": next_state,
                "opening": transition.opening,
                "closing": transition.closing,
            }

        self.size = 2 * len(states)
        table = [
            [build_entry(state_id, role) for role in (None, *template.roles)]
            for state_id in range(self.size)
        ]
        schema = "array<array<struct<then: int, opening: string, closing: string>>>"
        self._table = from_json(lit(json.dumps(table)), schema)
        self._verdicts = [
            VALID if state in template.final else UNFINISHED for state in states
        ]

    def move(self, state: Column, role: Column) -> Column:
        """Look up the next state and the turn's markers. The markers are null if the role is out of order."""
        return get(
            get(self._table, state),
            array_position(lit(self.template.roles), role).cast("int"),
        )

    def end(self, state: Column, roles: Column) -> Column:
        """Return the state reached after a sequence of turns."""
        return aggregate(roles, state, lambda acc, role: self.move(acc, role)["then"])

    def path(self, state: Column, roles: Column) -> Column:
        """Return the state before each turn, followed by the end state."""

        def append_next_state(states: Column, role: Column) -> Column:
            return concat(
                states, array(self.move(element_at(states, -1), role)["then"])
            )

        return aggregate(roles, array(state), append_next_state)

    def verdict(self, state: Column) -> Column:
        """Return the validation status of a conversation that ends in ``state``."""
        return coalesce(get(lit(self._verdicts), state), lit(OUT_OF_ORDER))


def escape(text: Column, template: ChatTemplate = LLAMA2_TEMPLATE) -> Column:
    """Insert the escape character after the first character of every control string, including overlapping ones."""
    first_chars = re.escape(
        "".join(sorted({control[0] for control in template.controls}))
    )
    control_start_pattern = (
        f"(?s)(?=[{first_chars}])(?={'|'.join(map(re.escape, template.controls))})."
    )
    pre_escaped = replace(text, lit(template.escape), lit(f"{template.escape};"))
    return regexp_replace(pre_escaped, control_start_pattern, f"$0\\{template.escape}")


def unescape(text: Column, template: ChatTemplate = LLAMA2_TEMPLATE) -> Column:
    """Reverse :func:`escape`, restoring the original text exactly."""
    escape_pattern = re.escape(template.escape)
    return regexp_replace(text, f"({escape_pattern});|{escape_pattern}", "$1")


def _turn_segments(turn: Column, transition: Column, template: ChatTemplate) -> Column:
    """Build the segments of one turn. Only those flagged ``marker`` may be encoded with special tokens."""
    is_loss_role = turn["role"].isin(*template.loss_roles)

    def segment(text: Column, is_marker: bool, loss: Column | bool = False) -> Column:
        return struct(
            text.alias("text"), lit(loss).alias("loss"), lit(is_marker).alias("marker")
        )

    def content_with_closing(closing: Column) -> list[Column]:
        content = segment(escape(turn["text"], template), False, is_loss_role)
        return [content, segment(closing, True, is_loss_role & template.learn_closing)]

    opening, separator, closing = map(lit, template.misplaced)
    header = [
        segment(opening, True),
        segment(escape(turn["role"], template), False),
        segment(separator, True),
    ]
    in_order = array(
        segment(transition["opening"], True),
        *content_with_closing(transition["closing"]),
    )
    return when(transition["opening"].isNotNull(), in_order).otherwise(
        array(*header, *content_with_closing(closing))
    )


def _run_state_machine(chunks: DataFrame, machine: _StateMachine) -> DataFrame:
    """Run the state machine over each row's ``turns`` from ``entry``. A null ``exit`` uses the row's end state."""
    with_states = chunks.withColumn(
        "states", machine.path(col("entry"), col("turns.role"))
    )

    def get_transition(turn: Column, i: Column) -> Column:
        return machine.move(get("states", i), turn["role"])

    segments = transform(
        "turns",
        lambda turn, i: _turn_segments(turn, get_transition(turn, i), machine.template),
    )
    return with_states.select(
        "conversation",
        col("first_turn").cast("long"),
        size("turns").cast("long").alias("n_turns"),
        F.filter(flatten(segments), lambda segment: segment["text"] != "").alias(
            "segments"
        ),
        F.filter("turns", lambda turn, i: get_transition(turn, i)["opening"].isNull())[
            "turn"
        ].alias("misplaced_turns"),
        machine.verdict(coalesce("exit", element_at("states", -1))).alias("verdict"),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_SORT_COLUMNS, "text"))).alias("turns")


def _with_sort_keys(turns: DataFrame) -> DataFrame:
    """Add compact sort keys that order distinct turns deterministically, even when turn numbers tie."""
    return turns.withColumns(
        {
            "unnumbered": isnull("turn"),
            "text_start": left("text", lit(32)),
            "text_hash": xxhash64("text"),
        }
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    """Collect each bounded-size conversation into one row. Map-side aggregation would not reduce the shuffle."""
    grouped = (
        _with_sort_keys(turns.repartition("conversation"))
        .groupBy("conversation")
        .agg(_collect_sorted_turns())
    )
    return grouped.withColumns(
        {"first_turn": lit(0), "entry": lit(0), "exit": lit(None).cast("int")}
    )


def _chunk_conversations(
    turns: DataFrame, machine: _StateMachine, turn_bytes: Column, part_bytes: int
) -> DataFrame:
    """Split conversations into bounded-size rows, each with its start state and its conversation's end state."""
    numbered = _with_sort_keys(turns).withColumns(
        {"row": monotonically_increasing_id(), "bytes": turn_bytes, "n": lit(1)}
    )
    with_offsets = add_running_aggregates(
        numbered, ["conversation"], [*_TURN_SORT_COLUMNS, "row"], sums=["bytes", "n"]
    )
    chunk_key = struct(
        "conversation", floor(col("bytes_before") / part_bytes).alias("number")
    )
    grouped = with_offsets.groupBy(chunk_key.alias("part")).agg(
        F.min("n_before").alias("first_turn"), _collect_sorted_turns()
    )
    chunks = materialize_table(grouped, last=F.max("part.number"))

    state_map = transform(
        lit(list(range(machine.size))), lambda state: machine.end(state, col("roles"))
    )
    state_maps = chunks.df.select("part", col("turns.role").alias("roles")).select(
        "part", state_map.alias("effect")
    )
    window = Window.partitionBy("part.conversation").orderBy("part.number")
    # Parallel prefix scan: each step doubles the number of chunks composed into a row's state mapping.
    for step in range(chunks.measures["last"].bit_length()):
        composed = transform("earlier", lambda state: get("effect", state))
        state_maps = state_maps.withColumn(
            "earlier", lag("effect", 2**step).over(window)
        )
        state_maps = state_maps.select(
            "part", coalesce(composed, "effect").alias("effect")
        )
    end_state = get("effect", 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_cols = {
        "entry": lag(end_state, 1, 0).over(window),
        "exit": last(end_state).over(full_window),
    }
    states = materialize_table(state_maps.withColumns(state_cols).drop("effect"))
    return chunks.df.join(states.for_join(), "part").select(
        "part.conversation", "turns", "first_turn", *state_cols
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = LLAMA2_TEMPLATE,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Validate and format every conversation, given one row per turn.

    Each output row has the id, ``n_turns``, the ``segments`` (text, loss, marker) of the formatted text, the turn
    numbers of any ``misplaced_turns`` and the conversation's ``verdict``: valid, unfinished or out_of_order. Invalid
    conversations are still formatted and left for the caller to filter. A conversation exceeding ``part_bytes`` or
    ``MAX_PART_TURNS`` turns is split across rows, with each row's turn offset in ``first_turn``. The text of a
    single turn is never split or truncated.

    Null text and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role, text
    prefix and text hash. Duplicate rows are kept as separate turns, and rows with a null id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    machine = _StateMachine(template)
    normalized = turns.select(
        col(id_col).alias("conversation"),
        col(turn_col).alias("turn"),
        coalesce(col(role_col), lit("")).alias("role"),
        coalesce(col(text_col), lit("")).alias("text"),
    )
    turn_bytes = greatest(
        octet_length("text") + octet_length("role"),
        lit(-(-part_bytes // MAX_PART_TURNS)),
    )
    sizes = normalized.groupBy(col("conversation").alias("large")).agg(
        F.sum(turn_bytes).alias("bytes")
    )
    salts = explode(lit(list(range(_NUM_SALTS)))).alias("salt")
    oversized = materialize_table(
        sizes.filter(col("bytes") > part_bytes).select("large", salts)
    )
    if oversized.rows:
        join_cond = col("conversation").eqNullSafe(col("large")) & (
            col("split") == col("salt")
        )
        salted = normalized.withColumn("split", spark_partition_id() % _NUM_SALTS)
        large_ids = oversized.for_join()
        large_df, small_df = (
            salted.join(large_ids, join_cond, how).drop("split")
            for how in ("left_semi", "left_anti")
        )
        chunks = _group_conversations(small_df).unionByName(
            _chunk_conversations(large_df, machine, turn_bytes, part_bytes)
        )
    else:
        chunks = _group_conversations(normalized)
    return _run_state_machine(chunks, machine).withColumnRenamed("conversation", id_col)


def formatted_text(segments: Column) -> Column:
    """Concatenate the segments into the model's input text."""
    return array_join(segments["text"], "")


def loss_target_text(
    segments: Column, template: ChatTemplate = LLAMA2_TEMPLATE
) -> Column:
    """Concatenate the segments included in the loss, without separators, and unescape the result."""
    return unescape(
        formatted_text(F.filter(segments, lambda segment: segment["loss"])), template
    )


def parse_turns(text: Column, template: ChatTemplate = LLAMA2_TEMPLATE) -> Column:
    """Parse formatted text back into an array of (role, text) turns."""
    closing_pattern = "|".join(
        dict.fromkeys(re.escape(closing) for _, closing, _ in template.forms)
    )

    def parse_turn(formatted: Column) -> Column:
        candidates = []
        for opening, closing, role in template.forms:
            body = substring(
                formatted,
                len(opening) + 1,
                length(formatted) - len(opening) - len(closing),
            )
            role_name, content = lit(role), body
            if role is None:
                role_name, content = (
                    substring_index(body, template.misplaced[1], side)
                    for side in (1, -1)
                )
            turn = struct(
                unescape(role_name, template).alias("role"),
                unescape(content, template).alias("text"),
            )
            candidates.append(
                when(formatted.startswith(opening) & formatted.endswith(closing), turn)
            )
        return coalesce(*candidates)

    return transform(
        regexp_extract_all(text, lit(f"(?s).*?(?:{closing_pattern})"), 0), parse_turn
    )
