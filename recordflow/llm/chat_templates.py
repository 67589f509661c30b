"""Declarative chat templates that define the allowed role order and the markers for each turn."""

import json
from dataclasses import dataclass
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Transition(NamedTuple):
    """A transition from `state` to `next_state` on a turn by `role`.

    The turn is rendered as `lead`, `opening`, its text and `closing`. `loss` controls whether the
    text contributes to the training loss, and `closing_loss` does the same for the closing marker.
    """

    state: str
    role: str
    next_state: str
    opening: str
    closing: str
    lead: str = ""
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class Template:
    """A state machine that starts in its first transition's state and accepts in a `final` state.

    A role with no transition is rendered with the three `other` markers, placed before its name,
    before its text and after its text. All markers are control strings, as are the `reserved`
    strings, such as a tokenizer's additional special tokens. A marker may start with a reserved
    string, for example when every turn opens with the same special token followed by the role name.
    """

    steps: tuple[Transition, ...]
    final: tuple[str, ...]
    other: tuple[str, str, str]
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if len({(step.state, step.role) for step in self.steps}) < len(self.steps):
            raise ValueError("A state may have only one step for each role.")
        marker_uses = {(step.opening, f"opens {step.role}") for step in self.steps}
        marker_uses |= {(step.closing, "closes") for step in self.steps}
        marker_uses |= {(step.lead, "leads") for step in self.steps if step.lead}
        marker_uses |= set(zip(self.other, ("names", "ends the name", "closes")))
        if len(dict(marker_uses)) < len(marker_uses):
            raise ValueError("A marker may have only one meaning.")
        for control, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(control[start:]) for start in range(1, len(control))
            )
            # Control strings that start at the same offset are escaped by the same backslash.
            allow_prefix = control == other or control not in dict(marker_uses)
            if (
                len(control) < 2
                or "\\" in control
                or overlaps
                or control in other[allow_prefix:]
            ):
                raise ValueError(
                    f"{control!r} could not be escaped, or not be told from {other!r}."
                )
        state_names = {
            name for step in self.steps for name in (step.state, step.next_state)
        }
        if not self.steps or not state_names.issuperset(self.final):
            raise ValueError(
                "A template needs steps, and they must name every final state."
            )

    @classmethod
    def from_json(cls, text: str) -> "Template":
        """Parse a JSON object of template fields, with each of its `steps` as a `Transition`."""
        fields = json.loads(text)
        fields["steps"] = [Transition(**step) for step in fields["steps"]]
        return cls(**{name: tuple(values) for name, values in fields.items()})

    @property
    def controls(self) -> list[str]:
        markers = {
            marker for step in self.steps for marker in (step.opening, step.closing)
        }
        leads = {step.lead for step in self.steps if step.lead}
        return sorted({*markers, *leads, *self.other, *self.reserved})

    def escape(self, text: Column) -> Column:
        r"""Insert a backslash after the first character of each control string: `<\/s>`.

        A control string that already has backslashes there gets one more, so escaping is
        reversible. All other text, including other backslashes, is unchanged.
        """
        return F.regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start() + r"\\", "$1")

    def read_turns(self, text: Column) -> Column:
        """Parse formatted text back into the `role` and original `text` of each turn."""
        role_by_opening = {step.opening: step.role for step in self.steps}
        lead_pattern = _regex_alternation(step.lead for step in self.steps)
        before_name, before_text, closing = self.other
        other_role_pattern = (
            f"{_regex_quote(before_name)}(.*?){_regex_quote(before_text)}"
        )
        header_pattern = rf"(?s)\A{lead_pattern}?(?:({_regex_alternation(role_by_opening)})|{other_role_pattern})"
        role_map = F.map_from_arrays(
            F.lit(list(role_by_opening)), F.lit(list(role_by_opening.values()))
        )

        def parse_turn(raw_turn: Column) -> Column:
            declared_role = F.try_element_at(
                role_map, F.regexp_extract(raw_turn, header_pattern, 1)
            )
            role = F.coalesce(
                declared_role,
                self.unescape(F.regexp_extract(raw_turn, header_pattern, 2)),
            )
            content = self.unescape(F.regexp_replace(raw_turn, header_pattern, ""))
            return F.struct(role.alias("role"), content.alias("text"))

        closing_pattern = _regex_alternation(
            [closing, *(step.closing for step in self.steps)]
        )
        return F.transform(
            F.array_remove(F.split(text, closing_pattern), ""), parse_turn
        )

    def loss_text(self, segments: Column) -> Column:
        """Unescape and concatenate the segments that contribute to the training loss."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return F.array_join(F.transform(loss_segments["text"], self.unescape), "")

    def _control_start(self) -> str:
        patterns = (
            rf"{_regex_quote(first_char)}(?=\\*+{_regex_alternation(control[1:] for control in controls)})"
            for first_char, controls in groupby(
                self.controls, key=lambda control: control[0]
            )
        )
        return f"({'|'.join(patterns)})"


def _regex_quote(text: str) -> str:
    return rf"\Q{text}\E"


def _regex_alternation(literals) -> str:
    return f"(?:{'|'.join(map(_regex_quote, sorted(set(literals))))})"


# An optional system prompt followed by instruction/reply pairs.
INSTRUCTION_TEMPLATE = Template(
    steps=(
        Transition("start", "system", "briefed", "<<SYS>>", "<</SYS>>", lead="<s>"),
        Transition("start", "user", "asked", "[INST]", "[/INST]", lead="<s>"),
        Transition("briefed", "user", "asked", "[INST]", "[/INST]"),
        Transition("asked", "assistant", "answered", "[REPLY]", "</s>", loss=True),
        Transition("answered", "user", "asked", "[INST]", "[/INST]", lead="<s>"),
    ),
    final=("answered",),
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
    reserved=("<unk>", "<|endoftext|>"),
)


def _chatml_transitions(
    role: str, states: tuple[str, ...], next_state: str
) -> list[Transition]:
    markers = (f"<|im_start|>{role}\n", "<|im_end|>\n")
    has_loss = role == "assistant"
    return [
        Transition(state, role, next_state, *markers, "", has_loss, has_loss)
        for state in states
    ]


# ChatML. An assistant turn may be followed by tool turns and then another assistant turn.
# The assistant's end-of-turn marker also contributes to the loss.
CHATML_TEMPLATE = Template(
    steps=(
        *_chatml_transitions("system", ("start",), "briefed"),
        *_chatml_transitions("user", ("start", "briefed", "answered"), "asked"),
        *_chatml_transitions("assistant", ("asked", "informed"), "answered"),
        *_chatml_transitions("tool", ("answered", "informed"), "informed"),
    ),
    final=("answered",),
    other=("<|im_start|>role:", "<|im_sep|>", "<|im_end|>\n"),
    reserved=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)

TEMPLATES = {"instructions": INSTRUCTION_TEMPLATE, "chatml": CHATML_TEMPLATE}
