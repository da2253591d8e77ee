"""Chat formatting for training: turn order validation, chat templating and per-segment loss masks."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.llm.frames import sanitize_text

# Turn numbers per window partition, so that sorting a very long conversation is spread across many tasks.
TURNS_PER_BLOCK = 1024
_CODES = string.digits + string.ascii_letters


@dataclass(frozen=True)
class RoleStateMachine:
    """Finite-state machine that validates turn order. Its state is the previous turn's role.

    A conversation must start with a role in ``initial``, follow ``transitions`` and end with a role in ``final``. After
    an invalid transition, validation continues from that turn's role so that each violation is reported once.
    """

    initial: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``, which is null before the first turn."""
        is_allowed = F.when(state.isNull(), role.isin(*self.initial))
        for previous_role, next_roles in self.transitions.items():
            is_allowed = is_allowed.when(state == previous_role, role.isin(*next_roles))
        return is_allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within roles and texts, these three delimiters, the ``reserved`` strings and ``escape`` itself are each replaced by
    ``escape`` followed by a digit or letter. This prevents text from injecting a turn and is fully reversible.
    """

    turn_start: str = "[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    machine: RoleStateMachine = field(default_factory=RoleStateMachine)

    def __post_init__(self):
        escape, *controls = self._codes
        used_codes = _CODES[: len(self._codes)]
        if (
            len(escape) != 1
            or escape in used_codes
            or len(self.reserved) + 4 > len(_CODES)
        ):
            raise ValueError(
                "The escape must be one character other than a code, and 58 strings can be reserved."
            )
        if any(
            not control or escape in control or control[0] in used_codes
            for control in controls
        ):
            raise ValueError(
                f"A control string must not be empty, hold the escape or start with one of {used_codes}."
            )

    @property
    def _codes(self) -> dict[str, str]:
        controls = dict.fromkeys(
            (
                self.escape,
                self.turn_start,
                self.text_start,
                self.turn_end,
                *self.reserved,
            )
        )
        return {control: self.escape + code for control, code in zip(controls, _CODES)}

    def escaped(self, text: Column) -> Column:
        """Replace every control string in ``text`` with its escape sequence."""
        for control, code in self._codes.items():
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the original text from the output of ``escaped``."""
        for control, code in reversed(self._codes.items()):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, body and end delimiter as structs of ``text`` and a ``loss`` mask flag."""
        is_loss_role = role.isin(*self.loss_roles)
        header = F.concat(
            F.lit(self.turn_start), self.escaped(role), F.lit(self.text_start)
        )
        parts = (
            (header, False),
            (self.escaped(text), is_loss_role),
            (self.turn_end, is_loss_role & self.loss_on_turn_end),
        )
        return F.array(
            *(F.struct(*alias_columns(text=part, loss=loss)) for part, loss in parts)
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""
        turn_start, text_start, turn_end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){text_start}(.*?){turn_end}")
        roles, texts = (
            F.regexp_extract_all(formatted_text, turn_pattern, group)
            for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(
                *alias_columns(role=self.unescaped(role), text=self.unescaped(text))
            ),
        )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a 1-based ``position``, ``role``, ``in_order`` (whether the transition is valid) and ``segments``.

    Every row is formatted, including out-of-order and duplicate rows. A null role or text becomes an empty string. Ties
    on turn number are broken by role and then text, null turn numbers sort last, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input returns no rows.
    """
    block = F.struct(
        "conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("number")
    ).alias("block")
    block_turns = turns.select(
        block,
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    # Derive each block's initial state and position offset from one small summary row per preceding block.
    block_stats = block_turns.groupBy("block").agg(
        *alias_columns(size=F.count("*"), last=F.max(F.struct("turn", "role"))["role"])
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_starts = block_stats.select(
        "block",
        *alias_columns(
            offset=F.sum("size").over(conversation_window) - F.col("size"),
            state=F.lag("last").over(conversation_window),
        ),
    )

    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    state = F.coalesce(F.lag("role").over(block_window), "state")
    return block_turns.join(block_starts, "block").select(
        "block.conv_id",
        (F.col("offset") + F.row_number().over(block_window)).alias("position"),
        "role",
        template.machine.allows(state, F.col("role")).alias("in_order"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def validate_conversations(
    formatted_turns: DataFrame, state_machine: RoleStateMachine = RoleStateMachine()
) -> DataFrame:
    """Return ``n_turns``, ``first_fault`` and ``is_valid`` for each conversation in the output of ``format_turns``.

    ``first_fault`` is the position of the first out-of-order turn. A conversation is valid if all its turns are in
    order and the state machine ends in a final state.
    """
    is_valid = F.bool_and("in_order") & F.max_by(
        F.col("role").isin(*state_machine.final), "position"
    )
    first_fault = F.min(F.when(~F.col("in_order"), F.col("position")))
    return formatted_turns.groupBy("conv_id").agg(
        *alias_columns(n_turns=F.count("*"), first_fault=first_fault, is_valid=is_valid)
    )
