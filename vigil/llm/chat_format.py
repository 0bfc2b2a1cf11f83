"""Chat training text: turns between marks, with a flag on every piece that the loss counts.

A template states how a conversation may go, as moves of a finite-state
machine from role to role, which marks stand around a turn, and whose words are learned.
Everything is made with Spark's own functions.

A long conversation is never one group: its turns are formatted in runs of
1,000. What a run does to the machine is a short list with
the state after it for each state before it, so whether a conversation keeps its order comes
from these lists alone, without the texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_TURNS = 1000
BROKEN = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """Moves (state, role -> next state), marks around a turn, and the roles that the loss counts.

    The first state is where conversations begin. A role that the state has no move for
    leads to ``broken``, which no role leaves. Both marks start with the only ``<``
    in them; the role stands between ``opening`` and ``>``.
    """

    moves: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {
        "begun": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    complete: tuple[str, ...] = ("answered",)
    learned: tuple[str, ...] = ("assistant",)
    opening: str = "<turn:"
    closing: str = "</turn>"

    def states(self) -> Column:
        """All states, the first one and ``broken`` at the ends."""
        return F.array(*[F.lit(s) for s in (*self.moves, BROKEN)])

    def after(self, state: Column, role: Column) -> Column:
        """The state that ``role`` leads to."""
        known = [F.lit(x) for old, to in self.moves.items() for role_, new in to.items() for x in (f"{old} {role_}", new)]
        return F.coalesce(F.try_element_at(F.create_map(*known), F.concat(state, F.lit(" "), role)), F.lit(BROKEN))

    def escaped(self, text: Column) -> Column:
        """``text`` without any mark: backslashes are doubled, and one is put behind the ``<`` of a mark."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for mark in (self.opening, self.closing):
            text = F.replace(text, F.lit(mark), F.lit("<\\" + mark[1:]))
        return text

    def unescaped(self, text: Column) -> Column:
        """The text that :meth:`escaped` was given; only its own backslashes stand alone behind a ``<``."""
        for mark in (self.opening, self.closing):
            text = F.replace(text, F.lit("<\\" + mark[1:]), F.lit(mark))
        return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Runs of formatted turns: conv_id, run, after, segments (text, loss).

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of turn (null first),
    then role and text; repeated rows are turns of their own, a null role or
    text counts as empty, and other columns are left out. Each turn gives an opening
    mark, its escaped text and a closing mark; only texts of learned roles have ``loss``. ``after``
    lists the state after the run for each state before it; :func:`state_after` puts the runs of a conversation
    together. Turns out of order are formatted all the same. An empty table gives no rows.
    """
    def pieces(t: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        opening = F.concat(F.lit(template.opening), F.url_encode(t["role"]), F.lit(">"))
        return F.array(piece(opening, F.lit(False)), piece(template.escaped(t["text"]), t["role"].isin(*template.learned)),
                       piece(F.lit(template.closing), F.lit(False)))

    def move(states: Column, t: Column) -> Column:
        return F.transform(states, lambda state: template.after(state, t["role"]))

    # A turn number repeated without end would make one large run; nothing else does.
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    runs = turns.groupBy("conv_id", run_of("turn").alias("run")).agg(F.sort_array(F.collect_list(said)).alias("t"))
    return runs.select("conv_id", "run", F.aggregate("t", template.states(), move).alias("after"),
                       F.flatten(F.transform("t", pieces)).alias("segments"))


def run_of(turn: str) -> Column:
    """The run that a turn belongs to; turns below 1,000 are run 0."""
    return F.floor(F.col(turn) / RUN_TURNS)


def state_after(runs: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The state in which a conversation ends: ``runs`` are the ``after`` lists of its runs in order.

    It is ``broken`` if any role was out of order.
    """
    states = template.states()
    return F.aggregate(runs, states[0], lambda state, after: F.element_at(after, F.array_position(states, state).cast("int")))


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What runs of :func:`format_chats` say: conv_id, run, after, chars, turns (role, text), learned.

    ``turns`` is read from the formatted text alone, ``learned`` from the pieces under the loss, in
    order and unescaped. ``chars`` is the length of the formatted text.
    """
    def turn(written: Column) -> Column:
        name = F.substring_index(written, ">", 1)
        return F.struct(F.url_decode(F.substring(name, len(template.opening) + 1, 1 << 30)).alias("role"),
                        template.unescaped(F.substring(written, F.length(name) + 2, F.lit(1 << 30))).alias("text"))

    texts = formatted.select("conv_id", "run", "after", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("all"),
                             F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]).alias("learned"))
    written = F.split("all", template.closing, -1)
    return texts.select("conv_id", "run", "after", F.length("all").cast("long").alias("chars"),
                        F.transform(F.slice(written, 1, F.size(written) - 1), turn).alias("turns"),
                        F.transform("learned", template.unescaped).alias("learned"))
