"""Conversations as training windows under a token budget, in built-in functions only.

A turn is written `<turn>role<text>what was said</turn>` and a line feed. Where a role or a text itself holds one of
the three marks, a backslash goes after its `<`, on top of any that are there already, so that it can be undone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

from tallyhouse.functions.expressions import evaluate_once, named_columns
from tallyhouse.llm.frames import document_text, materialize
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_running_sums

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
MARKER_TOKENS = 4
"""What the three marks and the role add to a turn's tokens."""

SECTION_TURNS = 512

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text", "tokens"]
_SECTION_KEYS = ["conv_id", "section", "sections"]


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def format_windows(
    turns: DataFrame,
    budget: int = 512,
    history_tokens: int = 128,
    history_turns: int = 2,
    tokens: Column | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Cut conversations (`conv_id`, `turn`, `role`, `text`) into windows of whole turns, of at most `budget` tokens.

    A system turn that opens the conversation opens all its windows. Then come up to `history_turns` turns from before,
    within `history_tokens`, and then as many new turns as fit. Every turn is new in exactly one window, and only
    there is an assistant's text a target. A turn that doesn't fit even without history gets a window that is
    `over_budget`; nothing is cut off. `tokens` counts a row's text, in words by default.

    A window has `conv_id`, its `section` of the conversation's `sections`, `window_no` within that, `text`, `n_tokens`,
    `over_budget`, the number `n_repeated` of leading turns that aren't new, and `loss_spans`: the `start` (from 0) and
    `length` of each target, in code points. A new section, and window, starts after every `section_turns` turns, so
    that no task needs a whole conversation.

    A null role or text is empty, and rows without `conv_id` are one conversation. Rows without `turn` come last. Rows
    with the same `turn` are ordered by role and text, and repeated rows are all kept.
    """
    if min(budget, section_turns) < 1 or not 0 <= history_turns <= section_turns:
        raise ValueError(
            "budget and section_turns must be positive, and history_turns from 0 to section_turns"
        )
    size = (
        greatest(
            word_count(document_text()) if tokens is None else tokens, lit(0)
        ).cast("long")
        + MARKER_TOKENS
    )
    cleaned = named_columns(
        is_unnumbered="turn IS NULL",
        role="coalesce(string(role), '')",
        text=document_text(),
        tokens=size,
    )
    rows = _split_into_sections(
        turns.select("conv_id", "turn", *cleaned), section_turns, history_turns
    )

    in_order = Window.partitionBy(*_SECTION_KEYS).orderBy("place", *_TURN_ORDER)
    turn = named_columns(
        end=F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        is_target="role = 'assistant'",
        head=concat(lit(TURN_START), escape(col("role")), lit(TEXT_START)),
        body=escape(col("text")),
    )
    section = named_columns(
        turns="sort_array(collect_list(struct(end, is_target, head, body)))",
        known="int(count_if(is_context))",
        system="int(count_if(role = 'system' AND end = tokens AND place = 1))",
    )
    sections = rows.select("*", *turn).groupBy(*_SECTION_KEYS).agg(*section)
    # From here on turns are counted from 0, and `starts[i]` tokens lie before turn i.
    sections = sections.withColumn("starts", expr("array_prepend(turns.end, 0L)"))
    spans = posexplode(_window_spans(budget, history_tokens, history_turns)).alias(
        "window_no", "span"
    )
    return _render_windows(sections.select("*", spans), budget)


def parse_turns(text: Column) -> Column:
    """The turns of a window's text, as an array of `role` and `text`."""

    def parse(turn: Column) -> Column:
        role, said = (substring_index(turn, TEXT_START, side) for side in (1, -1))
        return struct(
            *named_columns(
                role=unescape(substr(role, lit(len(TURN_START) + 1))),
                text=unescape(said),
            )
        )

    return transform(array_remove(split(text, TURN_END), ""), parse)


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Figures and digests of each conversation, from its windows' texts and masks alone, to hold against the source.

    `n_turns` and `turns_sha256` cover role, line feed, text and line feed of each new turn. `loss_chars` and
    `loss_sha256` cover the unescaped targets, and `formatted_chars` all windows. SHA-256 can't be computed in parts,
    so this check, unlike the formatting, does bring each conversation into one row.
    """
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, place: place >= col("n_repeated")
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span.start + 1, span["length"])),
    )
    parsed = windows.select(
        "*",
        evaluate_once(new_turns).alias("new"),
        array_join(targets, "").alias("loss"),
    )
    said = r"array_join(transform(new, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    figures = named_columns(
        n_turns="size(new)",
        said=said,
        loss_chars="length(loss)",
        formatted_chars="length(text)",
    )
    sections = _concat_parts(
        parsed.select(*_SECTION_KEYS, "window_no", "loss", *figures),
        _SECTION_KEYS,
        "window_no",
    )

    # A conversation of one section is digested where it is, so that only its digests are shuffled.
    early = {
        name: expr(f"if(sections = 1, sha2({name}, 256), {name})")
        for name in ("said", "loss")
    }
    whole = _concat_parts(
        sections.withColumns(early), ["conv_id", "sections"], "section"
    )
    turns_sha256, loss_sha256 = (
        expr(f"if(sections = 1, {name}, sha2({name}, 256))")
        for name in ("said", "loss")
    )
    digests = whole.withColumns(
        {"turns_sha256": turns_sha256, "loss_sha256": loss_sha256}
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _split_into_sections(
    rows: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Add `section`, `sections` and `is_context`: later sections get the system turn and some history as context.

    Conversations of several sections are numbered range by range, in `place`. In all others it is 1.
    """
    long = materialize(
        rows.groupBy("conv_id")
        .count()
        .where(col("count") > section_turns)
        .select("conv_id")
    )
    whole = rows.select(
        "*", *named_columns(section="0L", sections="1L", is_context="false", place="1L")
    )
    if long.isEmpty():
        return whole
    # Only equal rows are told apart by the arbitrary number, so it changes no result.
    counted = join_lookup(rows, long, "conv_id").select(
        "*", *named_columns(one="1L", any="monotonically_increasing_id()")
    )
    counted = with_running_sums(counted, ["conv_id"], [*_TURN_ORDER, "any"], ["one"])
    own = f"(one_so_far - 1) div {section_turns}"
    last = f"(one_total - 1) div {section_turns}"
    reach = f"if(one_so_far = 1 AND role = 'system', {last}, (one_so_far - 1 + {history_turns}) div {section_turns})"
    dealt = counted.select(
        "*", *named_columns(section=f"explode(sequence({own}, least({reach}, {last})))")
    )
    position = named_columns(
        sections=f"{last} + 1", is_context=f"section > {own}", place="one_so_far"
    )
    dealt = dealt.select(*rows.columns, "section", *position)
    return join_lookup(whole, long, "conv_id", how="left_anti").unionByName(dealt)


def _window_spans(budget: int, history_tokens: int, history_turns: int) -> Column:
    """A section's windows: each shows the turns from `shown` up to `stop`, and those from `new` on are new."""
    room = f"{budget} - starts[system]"
    fitting_history = f"""filter(
        sequence(greatest(system, turn - {history_turns}), turn),
        first -> starts[turn] - starts[first] <= {history_tokens} AND starts[turn + 1] - starts[first] <= {room}
    )"""
    opened = (
        f"named_struct('shown', coalesce(get({fitting_history}, 0), turn), 'new', turn)"
    )
    latest_first = f"""aggregate(
        filter(sequence(0, size(turns) - 1), turn -> turn >= greatest(known, system)),
        CAST(array() AS array<struct<shown: int, new: int>>),
        (spans, turn) -> if(
            starts[turn + 1] - starts[get(spans, 0).shown] <= {room}, spans, array_prepend(spans, {opened})
        ),
        spans -> transform(spans, (span, no) -> named_struct(
            'shown', span.shown, 'new', span.new, 'stop', coalesce(get(spans, no - 1).new, size(turns))
        ))
    )"""
    system_alone = "array(named_struct('shown', 1, 'new', 1, 'stop', 1))"
    return expr(f"if(size(turns) = system, {system_alone}, reverse({latest_first}))")


def _render_windows(spans: DataFrame, budget: int) -> DataFrame:
    shown = expr(
        "concat(slice(turns, 1, system), slice(turns, span.shown + 1, span.stop - span.shown))"
    )
    parts = named_columns(
        shown=evaluate_once(shown),
        n_tokens="starts[system] + starts[span.stop] - starts[span.shown]",
        n_repeated="if(section + window_no = 0, 0, system + span.new - span.shown)",
    )
    text_starts = f"""aggregate(
        shown,
        array(named_struct('start', -{len(TURN_END)}, 'length', 0)),
        (texts, turn) -> array_append(texts, named_struct(
            'start', element_at(texts, -1).start + element_at(texts, -1).length + {len(TURN_END)} + length(turn.head),
            'length', length(turn.body)
        ))
    )"""
    window = named_columns(
        text=array_join(
            transform(
                "shown", lambda turn: concat(turn.head, turn.body, lit(TURN_END))
            ),
            "",
        ),
        over_budget=f"n_tokens > {budget}",
        loss_spans=f"filter({text_starts}, (text, no) -> no > n_repeated AND get(shown, no - 1).is_target)",
    )
    return (
        spans.select(*_SECTION_KEYS, "window_no", *parts)
        .select("*", *window)
        .drop("shown")
    )


def _concat_parts(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "formatted_chars")
    )
    joined = parts.groupBy(*keys).agg(
        *sums,
        *named_columns(parts=f"sort_array(collect_list(struct({order}, said, loss)))"),
    )
    return joined.withColumns(
        {name: array_join(f"parts.{name}", "") for name in ("said", "loss")}
    ).drop("parts")
