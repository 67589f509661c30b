"""Format conversations for training with a finite-state machine in pure Spark SQL.

A template's state machine consumes a conversation's roles. Each transition validates one turn and
emits its segments. Conversations are split into parts by turn number, so a very long one does not
have to fit in a single task. Using only the roles, each part is first evaluated from every start
state; composing those outcomes gives each part's actual entry state. The text is shuffled once.

Duplicate, null or sparse turn numbers would produce oversized parts or too many parts. Such skewed
conversations go through a distributed sort and are split by turn rank instead. If there are still
too many parts, their outcomes are composed recursively in groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.chat_templates import INSTRUCTION_TEMPLATE, Transition, Template
from recordflow.llm.texts import sanitise_text
from recordflow.operators.joins import skew_join
from recordflow.operators.totals import add_prefix_sums
from recordflow.scratch import materialize_to_parquet

TURNS_PER_PART, PARTS_PER_GROUP = 1024, 1024


def format_chats(
    turns: DataFrame,
    template: Template = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per conversation part.

    Each row has the `conv_id`, a zero-based `part` out of `n_parts`, its `segments` (structs of
    `text` and a `loss` flag) and their concatenated `text`. Two columns describe the whole
    conversation: `n_out_of_order` counts the turns that violate the template's role order, and
    `valid` is true if there are none and the conversation ends in a final state. A part has at most
    twice `turns_per_part` turns.

    Turns are never dropped or truncated. An out-of-order turn is rendered with its role's first
    transition, and the state machine continues from there. An undeclared role counts as out of
    order, is rendered by name and is excluded from the loss. A null text or role is treated as
    empty. Null turn numbers sort last, ties are broken by role and then text, and duplicate rows
    count as separate turns. Rows with a null `conv_id` form one conversation. Empty input returns
    no rows, and other columns are ignored.
    """
    text_cols = sanitise_text("role").alias("role"), sanitise_text().alias("text")
    machine = _StateMachine(template)
    keyed_turns, max_parts = _split_into_parts(
        turns.select("conv_id", "turn", *text_cols), turns_per_part
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    parts = (
        keyed_turns.groupBy("key")
        .agg(sorted_turns)
        .join(_validate_turn_order(keyed_turns, machine, max_parts), "key")
    )
    with_states = parts.withColumn(
        "states", machine.states_along(F.col("turns.role"), F.col("entry"))
    )
    turn_segments = F.transform(
        "turns", lambda turn, i: machine.emit(F.col("states")[i], turn)
    )
    segments = F.filter(
        F.flatten(turn_segments), lambda segment: segment["text"] != ""
    ).alias("segments")
    metadata_cols = ("part", "n_parts", "n_out_of_order", "valid")
    return _with_text(with_states.select("key.conv_id", *metadata_cols, segments))


def merge_chat_parts(parts: DataFrame) -> DataFrame:
    """Merge the output of `format_chats` into one row per conversation.

    Each conversation must fit in a single row. Only multi-part conversations are shuffled.
    """
    group_cols = ["conv_id", "n_out_of_order", "valid"]
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "segments")))
    merged = (
        parts.filter("n_parts > 1")
        .groupBy(group_cols)
        .agg(F.flatten(sorted_parts["segments"]))
    )
    return _with_text(
        parts.filter("n_parts = 1").select(*group_cols, "segments").union(merged)
    )


def _split_into_parts(turns: DataFrame, part_size: int) -> tuple[DataFrame, int]:
    """Return the turns with a sortable part `key`, and the approximate maximum parts per chat."""
    is_null_turn = F.col("turn").isNull()

    def add_part_key(df: DataFrame, position_col: str) -> DataFrame:
        bucket = F.expr(f"CAST({position_col} AS bigint) div {part_size}").alias(
            "stretch"
        )
        key = F.struct("conv_id", is_null_turn.alias("is_last"), bucket).alias("key")
        return df.select(key, "turn", "role", "text")

    keyed_by_turn = add_part_key(turns, "turn")
    is_skewed = (F.max("count") > 2 * part_size) | (F.count("*") > PARTS_PER_GROUP)
    counts_by_chat = (
        keyed_by_turn.groupBy("key")
        .count()
        .groupBy(F.struct("key.conv_id").alias("chat"))
    )
    skewed_chats = materialize_to_parquet(
        counts_by_chat.agg(F.when(is_skewed, F.sum("count")).alias("length")).dropna()
    )
    (max_turns,) = skewed_chats.agg(F.max("length")).first()
    if max_turns is None:
        return keyed_by_turn, PARTS_PER_GROUP

    with_join_key = turns.withColumn("chat", F.struct("conv_id"))
    regular_turns, skewed_turns = (
        skew_join(with_join_key, skewed_chats, ["chat"], how)
        for how in ("left_anti", "left_semi")
    )
    # A unique tiebreaker lets the sort spread even identical rows across tasks.
    with_row_id = materialize_to_parquet(
        skewed_turns.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_cols = ["conv_id", is_null_turn, "turn", "role", "text", "serial"]
    ranked = add_prefix_sums(with_row_id, sort_cols, {"rank": F.lit(1)})
    return (
        add_part_key(regular_turns, "turn").union(add_part_key(ranked, "rank")),
        max_turns // part_size,
    )


def _with_text(chats: DataFrame) -> DataFrame:
    return chats.withColumn("text", F.array_join("segments.text", ""))


class _StateMachine:
    """A template compiled to a literal transition table, indexed by integer state and role."""

    def __init__(self, template: Template):
        self.template = template
        state_names = (
            name for step in template.steps for name in (step.state, step.next_state)
        )
        self.states = list(dict.fromkeys(state_names))
        self.roles = list(dict.fromkeys(step.role for step in template.steps))
        rows = (
            [self._entry(state, role) for role in (None, *self.roles)]
            for state in self.states
        )
        self.table = F.array(*(F.array(*row) for row in rows))

    def move(self, state: Column, role: Column) -> Column:
        return self.table[state][F.array_position(F.lit(self.roles), role).cast("int")]

    def outcomes(self, roles: Column) -> Column:
        """Return the end `state` and violation count (`faults`) of `roles` for each start state."""

        def apply_role(acc: Column, role: Column) -> Column:
            transition = self.move(acc["state"], role)
            return _run(
                transition["next_state"], acc["faults"] + transition["fault"], 1
            )

        return self.from_every_state(roles, apply_role)

    def from_every_state(self, items: Column, merge_fn) -> Column:
        start_states = F.lit(list(range(len(self.states))))
        return F.transform(
            start_states, lambda start: F.aggregate(items, _run(start), merge_fn)
        )

    def states_along(self, roles: Column, entry_state: Column) -> Column:
        """Return the state before each role, followed by the state after the last one."""
        return _scan(
            roles, entry_state, lambda state, role: self.move(state, role)["next_state"]
        )

    def emit(self, state: Column, turn: Column) -> Column:
        """Return a turn's three segments: header, escaped text and closing marker."""
        transition = self.move(state, turn["role"])
        escape = self.template.escape
        role_label = F.concat(escape(turn["role"]), F.lit(self.template.other[1]))
        header = F.concat_ws(
            "", transition["head"], F.when(~turn["role"].isin(self.roles), role_label)
        )
        return F.array(
            _make_segment(header, F.lit(False)),
            _make_segment(escape(turn["text"]), transition["loss"]),
            _make_segment(transition["closing"], transition["closing_loss"]),
        )

    def is_final(self, state: Column) -> Column:
        return F.lit([name in self.template.final for name in self.states])[state]

    def _entry(self, state: str, role: str | None) -> Column:
        role_steps = [step for step in self.template.steps if step.role == role]
        allowed_steps = [step for step in role_steps if step.state == state]
        before_name, _, closing = self.template.other
        step = [
            *allowed_steps,
            *role_steps,
            Transition(state, role, state, before_name, closing),
        ][0]
        fields = {
            "next_state": self.states.index(step.next_state),
            "fault": int(not allowed_steps),
            "head": step.lead + step.opening,
            "closing": step.closing,
            "loss": step.loss,
            "closing_loss": step.closing_loss,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _validate_turn_order(
    keyed_turns: DataFrame, machine: _StateMachine, max_parts: int
) -> DataFrame:
    """Return each part's `key`, index, `entry` state and conversation-level validation result."""
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"].alias(
        "roles"
    )
    outcomes = machine.outcomes(F.col("roles")).alias("outcomes")
    end = F.col("end")
    parts = keyed_turns.groupBy("key").agg(roles).select("key", outcomes)
    return _compose_part_transitions(parts, machine, max_parts).select(
        "key",
        F.col("before.parts").alias("part"),
        F.col("before.state").alias("entry"),
        end["parts"].alias("n_parts"),
        end["faults"].alias("n_out_of_order"),
        ((end["faults"] == 0) & machine.is_final(end["state"])).alias("valid"),
    )


def _compose_part_transitions(
    parts: DataFrame, machine: _StateMachine, max_parts: int
) -> DataFrame:
    """Compose part `outcomes` into the accumulator `before` each `key` and at its chat's `end`."""

    def compose(acc: Column, outcomes: Column) -> Column:
        outcome = outcomes[acc["state"]]
        return _run(
            outcome["state"],
            *(acc[name] + outcome[name] for name in ("faults", "parts")),
        )

    members = F.sort_array(F.collect_list(F.struct("key", "outcomes"))).alias("members")
    outcomes = F.col("members.outcomes")
    if max_parts <= PARTS_PER_GROUP:
        boundary_cols = {
            "before": _run(0),
            "end": F.aggregate(outcomes, _run(0), compose),
        }
        groups = parts.groupBy("key.conv_id").agg(members).withColumns(boundary_cols)
    else:
        group_key = F.col("key").withField(
            "stretch", F.expr(f"key.stretch div {PARTS_PER_GROUP}")
        )
        grouped_parts = parts.withColumn("wider", group_key).groupBy("wider")
        groups = materialize_to_parquet(
            grouped_parts.agg(members).toDF("key", "members")
        )
        group_outcomes = groups.select(
            "key", machine.from_every_state(outcomes, compose).alias("outcomes")
        )
        groups = groups.join(
            _compose_part_transitions(
                group_outcomes, machine, max_parts // PARTS_PER_GROUP
            ),
            "key",
        )
    before = _scan(outcomes, F.col("before"), compose).alias("before")
    scanned = groups.select(F.col("members.key").alias("key"), before, "end")
    return scanned.select(F.inline(F.arrays_zip("key", "before")), "end").dropna(
        subset="key"
    )


def _scan(items: Column, initial: Column, merge_fn) -> Column:
    """Return the prefix scan of `items`: `initial`, then each successive result of `merge_fn`."""
    return F.aggregate(
        items,
        F.array(initial),
        lambda acc, item: F.array_append(acc, merge_fn(F.element_at(acc, -1), item)),
    )


def _run(
    state: Column | int, n_violations: Column | int = 0, n_parts: Column | int = 0
) -> Column:
    """Build an accumulator struct of the current state and the running violation and part counts."""
    counts = F.lit(n_violations).cast("long").alias("faults"), F.lit(n_parts).alias(
        "parts"
    )
    return F.struct(F.lit(state).alias("state"), *counts)


def _make_segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))
