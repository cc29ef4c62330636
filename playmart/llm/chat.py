"""Chat formatting with a template that can always be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: A turn is OPEN, a header, the text, CLOSE.  User and assistant have headers
#: of their own; any other role stands between ROLE and END_ROLE.
OPEN, CLOSE = "<s>", "</s>"
USER, ASSISTANT = "[INST]", "[/INST]"
ROLE, END_ROLE = "[ROLE]", "[/ROLE]"
_REST = r"(/?s>|/?INST\]|/?ROLE\])"
_CONTROL = r"[<\[]" + _REST


def escaped(text: Column) -> Column:
    """A backslash more inside every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def rendered(role: Column, text: Column) -> Column:
    header = (F.when(role == "user", F.lit(USER)).when(role == "assistant", F.lit(ASSISTANT))
              .otherwise(F.concat(F.lit(ROLE), role, F.lit(END_ROLE))))
    return F.concat(F.lit(OPEN), header, text, F.lit(CLOSE))


def parsed(formatted: Column) -> Column:
    """The turns of rendered text: role, text and, in characters of the rendered
    text, ``skip`` and ``take``: how many carry no loss and how many then do.  The
    next turn's ``skip`` goes on from there, and covers the mark that closes this one.
    A text with a control string in it is not in the grammar and comes back null."""
    inner = F.substring(formatted, F.lit(len(OPEN) + 1), F.length(formatted) - len(OPEN) - len(CLOSE))

    def turn(part: Column) -> Column:
        of = lambda start, role: F.struct(
            role.alias("role"), F.substring(part, start + 1, F.length(part)).alias("body"))
        named = F.substring_index(part, END_ROLE, 1)
        return (F.when(part.startswith(USER), of(F.lit(len(USER)), F.lit("user")))
                .when(part.startswith(ASSISTANT), of(F.lit(len(ASSISTANT)), F.lit("assistant")))
                .otherwise(of(F.length(named) + len(END_ROLE), unescaped(F.substring(named, len(ROLE) + 1, 1 << 30)))))

    def masked(part: Column, i: Column, got: Column) -> Column:
        take = F.when(got["role"] == "assistant", F.length(got["body"])).otherwise(0)
        text = F.when(~F.regexp_like(got["body"], F.lit(_CONTROL)), unescaped(got["body"]))
        before = F.when(i > 0, len(CLOSE) + len(OPEN)).otherwise(len(OPEN))
        return F.struct(got["role"].alias("role"), text.alias("text"),
                        (before + F.length(part) - take).alias("skip"), take.alias("take"))

    return F.transform(F.split(inner, CLOSE + OPEN), lambda part, i: masked(part, i, turn(part)))


def under_loss(formatted: Column, turns: Column) -> Column:
    """The text of each turn that its mask covers, unescaped; ``turns`` as ``parsed`` gives them."""
    closed = F.split(F.substring(formatted, F.lit(1), F.length(formatted) - len(CLOSE)), CLOSE + OPEN)
    covered = lambda part, turn: unescaped(F.substring(part, turn["skip"] + 1, turn["take"]))
    return F.transform(closed, lambda part, i: covered(F.when(i > 0, F.concat(F.lit(CLOSE + OPEN), part)).otherwise(part), F.get(turns, i)))


def format_turn(role: Column, text: Column) -> Column:
    """The turn as it stands if parsing returns it unchanged, else escaped."""
    plain = rendered(role, text)
    back = parsed(plain)
    same = (F.size(back) == 1) & (F.get(back, F.lit(0))["role"] == role) & (F.get(back, F.lit(0))["text"] == text)
    return F.when(same, plain).otherwise(rendered(escaped(role), escaped(text)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` text and the ``turns`` parsed back from it.

    ``turns`` (conv_id, turn, role, text) are rendered one by one, reparsed, and
    escaped only where the parser does not return the source.  The joined text
    is parsed once more; a conversation that differs from its source fails the
    job.  The elements of ``turns`` hold role, text, skip and take (see ``parsed``).

    Null roles and texts count as empty.  Null conv_ids form one conversation.
    Turns with the same number are ordered by role and text, null numbers first;
    repeated rows are repeated turns.  An empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    each = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("source"),
                        format_turn(role, text).alias("rendered"))
    whole = (each.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("source", "rendered"))).alias("_all"))
             .withColumn("formatted", F.array_join(F.col("_all.rendered"), ""))
             .withColumn("turns", parsed(F.col("formatted"))))
    pairs = lambda turns: F.transform(turns, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    same = pairs(F.col("_all.source")) == pairs(F.col("turns"))
    return whole.select("conv_id", F.when(same, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a conversation does not survive its template"))).alias("formatted"), "turns")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    loss = F.array_join(under_loss(F.col("formatted"), F.col("turns")), "")
    return formatted.withColumn("_loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
