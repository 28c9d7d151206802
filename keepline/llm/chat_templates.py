"""Chat templates, declared as finite-state machines over roles.

A template defines the roles allowed in each state, the next state, and the markers that wrap each turn.
Markers can therefore depend on earlier turns, e.g. when a system prompt shares a block with the first user message.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations, product


@dataclass(frozen=True)
class Transition:
    """A transition from ``state`` to ``then`` on a turn by ``role``, wrapped in ``opening`` and ``closing`` markers."""

    state: str
    role: str
    then: str
    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. Conversations start in the first transition's state and are valid if they end in ``final``.

    A turn with no matching transition leaves the state unchanged. Its role and text are rendered between the three
    ``misplaced`` markers, so no data is lost. Text from ``loss_roles`` is included in the training loss, as is its
    closing marker if ``learn_closing`` is set.

    To prevent marker injection, ``escape`` is inserted after the first character of any of ``controls`` found in
    the text, and a literal ``escape`` is followed by a semicolon. Templates whose output can't be parsed back
    unambiguously are rejected.
    """

    moves: tuple[Transition, ...]
    final: tuple[str, ...]
    controls: tuple[str, ...]
    misplaced: tuple[str, str, str]
    loss_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    escape: str = "␛"

    def __post_init__(self) -> None:
        if len(
            {(transition.state, transition.role) for transition in self.moves}
        ) < len(self.moves):
            raise ValueError("a role has two moves in one state")
        if not self.moves or not set(self.final) <= set(self.states):
            raise ValueError("every final state must occur in a move")
        self._check_controls()
        self._check_markers()

    @property
    def states(self) -> list[str]:
        """All states, with the initial state first."""
        return list(
            dict.fromkeys(
                state
                for transition in self.moves
                for state in (transition.state, transition.then)
            )
        )

    @property
    def roles(self) -> list[str]:
        """The roles that appear in at least one transition."""
        return list(dict.fromkeys(transition.role for transition in self.moves))

    @property
    def forms(self) -> list[tuple[str, str, str | None]]:
        """Distinct (opening, closing, role) turn formats, longest opening first. Role is None for misplaced turns."""
        role_forms = [
            (transition.opening, transition.closing, transition.role)
            for transition in self.moves
        ]
        distinct_forms = dict.fromkeys(
            [*role_forms, (self.misplaced[0], self.misplaced[2], None)]
        )
        return sorted(distinct_forms, key=lambda form: -len(form[0]))

    def _first_control(self, marker: str) -> str | None:
        match = re.search("|".join(map(re.escape, self.controls)), marker)
        return match and match.group()

    def _check_controls(self) -> None:
        if len(self.escape) != 1 or self.escape == ";":
            raise ValueError("the escape must be one character other than a semicolon")
        if any(
            len(control) < 2 or {self.escape, ";"} & set(control)
            for control in self.controls
        ):
            raise ValueError("a control string can't be broken by an escape")
        if any(inner in outer for inner, outer in permutations(self.controls, 2)):
            raise ValueError("one control string contains another")

    def _check_markers(self) -> None:
        openings = {self.misplaced[1], *(opening for opening, _, _ in self.forms)}
        closings = {self.misplaced[1], *(closing for _, closing, _ in self.forms)}
        closing_controls = [self._first_control(closing) for closing in closings]
        if not all(closing_controls) or len(set(closing_controls)) < len(
            closing_controls
        ):
            raise ValueError(
                "every marker that ends a text needs a control string of its own"
            )
        if any(
            self._first_control(form[1]) in other_form[0]
            for form, other_form in product(self.forms, repeat=2)
        ):
            raise ValueError("the control string that closes a turn also opens one")
        for control in self.controls:
            for prefix, suffix in (
                (control[:i], control[i:]) for i in range(1, len(control))
            ):
                if any(m.endswith(prefix) for m in openings) or any(
                    m.startswith(suffix) for m in closings
                ):
                    raise ValueError(
                        f"a text and the marker beside it could together spell {control}"
                    )
        for (longer, closing, _), (shorter, other_closing, _) in permutations(
            self.forms, 2
        ):
            if closing == other_closing and longer.startswith(shorter):
                if not self._first_control(longer.removeprefix(shorter)):
                    raise ValueError(
                        f"turns that open with {shorter!r} and {longer!r} can't be told apart"
                    )


# User turns are wrapped in [INST] tags and each exchange in BOS/EOS tokens. The system prompt is in the first [INST].
LLAMA2_TEMPLATE = ChatTemplate(
    moves=(
        Transition(
            "start", "system", "instructed", "<s>[INST] <<SYS>>\n", "\n<</SYS>>\n\n"
        ),
        Transition("start", "user", "asked", "<s>[INST] ", " [/INST]"),
        Transition("instructed", "user", "asked", "", " [/INST]"),
        Transition("asked", "assistant", "answered", " ", " </s>"),
        Transition("answered", "user", "asked", "<s>[INST] ", " [/INST]"),
    ),
    final=("answered",),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    misplaced=("[ROLE]", "[TEXT]", "[/TEXT]"),
)

# Every turn starts with a role header. The assistant may call tools and must respond after the tool results.
CHATML_TEMPLATE = ChatTemplate(
    moves=tuple(
        Transition(state, role, next_state, f"<|im_start|>{role}\n", "<|im_end|>\n")
        for state, role, next_state in (
            ("start", "system", "instructed"),
            ("start", "user", "asked"),
            ("instructed", "user", "asked"),
            ("asked", "assistant", "answered"),
            ("answered", "user", "asked"),
            ("answered", "tool", "informed"),
            ("informed", "tool", "informed"),
            ("informed", "assistant", "answered"),
        )
    ),
    final=("answered",),
    controls=("<|im_start|>", "<|im_end|>", "<|im_role|>", "<|im_sep|>"),
    misplaced=("<|im_role|>", "<|im_sep|>", "<|im_end|>\n"),
)
