"""Format conversations for fine-tuning, with a loss mask, so that no text can forge a turn.

Each turn is rendered as it is and parsed again. Where the parser recovers anything else, the turn
is escaped one level further, until source and result are identical. The assembled text is then
parsed once more as a whole. All of this runs in the JVM, and the texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.chat_templates import ESCAPE_LEVELS, HEADINGS, ChatTemplate
from ledgersieve.operators.ordered import OrderedGroups

_TURN_ORDER = ("turn IS NULL", "turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closing: bool = False,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """One row per ``conv_id``, or several for one that is longer than ``part_chars``.

    The other columns are ``part``, which rises from 0, the ``formatted`` text, its ``loss_spans``
    from ``start`` to before ``stop`` in code points, ``n_turns`` and ``n_escaped``.

    Every row is a turn, even a repeated one. Rows are ordered by ``turn``, nulls last, and ties by
    role and text. A null role or text is empty, bytes that are not UTF-8 become replacement
    characters, and the rows without an id form one conversation. No rows give no rows.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``role`` and ``text``. No other column is read.
        template: How turns are written.
        trained_roles: The roles whose contents the loss covers, one span per turn.
        train_on_closing: Whether it covers the closing too, so that a model learns to stop.
        part_chars: A part holds the turns that begin within so many characters, each of them
            whole. The parts of a conversation add up to its text, and no task gathers them all.

    Raises:
        ValueError: If ``part_chars`` is not positive. The job itself fails, rather than write a
            text that does not parse back.
    """
    if part_chars < 1:
        raise ValueError("A part needs at least one character")
    settled = _with_label_and_escape_level(turns, template)
    sized = settled.withColumn("width", F.length(_render_turn(settled, template)))
    placed = (
        OrderedGroups.of(sized, ["conv_id"])
        .running(_TURN_ORDER, stop=("sum", "width"))
        .rows
    )
    placed = placed.withColumn("start", F.col("stop") - F.col("width"))
    turn = F.struct("start", "stop", "role", "text", "label", "level")
    is_escaped = (F.col("level") > 0) | F.col("label").startswith(template.escape)
    parts = placed.groupBy(
        "conv_id", F.expr(f"start div {part_chars}").alias("part")
    ).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.min("start").alias("origin"),
        F.count("*").alias("n_turns"),
        F.count_if(is_escaped).alias("n_escaped"),
    )

    def span(turn: Column) -> Column:
        heading = len(template.opening + template.separator) + F.length(turn.label)
        ending = len(template.spacing) + (
            0 if train_on_closing else len(template.closing)
        )
        start = turn.start - F.col("origin") + heading
        stop = turn.stop - F.col("origin") - ending
        return F.struct(start.alias("start"), stop.alias("stop"))

    pieces = F.transform("turns", lambda turn: _render_turn(turn, template))
    trained = F.filter("turns", lambda turn: turn.role.isin(*trained_roles))
    return parts.withColumn("formatted", F.concat_ws("", pieces)).select(
        "conv_id",
        "part",
        _validate_round_trip(F.col("formatted"), F.col("turns"), template).alias(
            "formatted"
        ),
        F.transform(trained, span).alias("loss_spans"),
        "n_turns",
        "n_escaped",
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = HEADINGS
) -> DataFrame:
    """Add the ``turns`` that the ``formatted`` text holds, and the ``loss_texts`` under its spans.

    Both are unescaped. A turn that breaks the grammar is null, and a null text has null turns.
    """
    # With four bytes per character, a span is found without walking the text before it.
    wide = F.array(F.encode("formatted", "UTF-32"))
    # A decoder swallows one byte order mark, which must not be the text's own.
    mark = F.lit("\ufeff".encode("utf-32-be"))

    def covered(text: Column) -> Column:
        def content(span: Column) -> Column:
            cut = F.substring(text, 4 * span.start + 1, 4 * (span.stop - span.start))
            return F.decode(F.concat(mark, cut), "UTF-32")

        return F.transform(F.transform("loss_spans", content), template.unescaped)

    turns = template.parse(F.col("formatted"))
    loss_texts = F.transform(wide, covered)[0]
    return formatted.withColumns({"turns": turns, "loss_texts": loss_texts})


def _with_label_and_escape_level(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """The turns, each with a ``label`` and the lowest escape ``level`` at which it parses back."""
    role = F.col("role")
    text = F.col("text")
    label = F.col("label")
    nothing = F.lit("")
    filled = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), nothing)).alias(name)
        for name in ("role", "text")
    )

    def parses_back(label: Column, content: Column, text: Column) -> Column:
        recovered = template.parse(template.render(label, content))
        return recovered.eqNullSafe(F.array(F.struct(role, text.alias("text"))))

    plain = template.plain_label(role)
    labels = F.when(
        parses_back(plain, nothing, nothing), plain
    ), template.escaped_label(role)
    levels = (
        F.when(parses_back(label, template.escaped(text, level), text), level)
        for level in ESCAPE_LEVELS
    )
    return (
        turns.select("conv_id", "turn", *filled)
        .withColumn("label", F.coalesce(*labels))
        .withColumn("level", F.coalesce(*levels, _raise_format_error()))
    )


def _render_turn(turn: Column | DataFrame, template: ChatTemplate) -> Column:
    contents = (
        F.when(turn["level"] == level, template.escaped(turn["text"], level))
        for level in ESCAPE_LEVELS
    )
    return template.render(turn["label"], F.coalesce(*contents))


def _validate_round_trip(
    formatted: Column, turns: Column, template: ChatTemplate
) -> Column:
    source = F.transform(
        turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))
    )
    return F.when(template.parse(formatted).eqNullSafe(source), formatted).otherwise(
        _raise_format_error()
    )


def _raise_format_error() -> Column:
    complaint = F.lit("The template cannot express conversation")
    return F.raise_error(F.concat_ws(" ", complaint, F.col("conv_id").cast("string")))
