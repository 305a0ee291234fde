"""Dropping boilerplate lines, also where their names, dates or numbers vary.

Lines are parsed with the fixed-depth tree of He et al., "Drain" (2017): tokens with a digit are masked, and a line's
token count and leading tokens are its path to a leaf. The original then compares a leaf's lines one after another.
Here they vote instead, which needs no order and spreads a large leaf over all tasks: each token is counted at its
position in its leaf, a line keeps its best-supported tokens, and the others are its variable fields. So
"Posted by Ann on 3 May" and "Posted by Bo on 17 May" both become "Posted by * on * May".

Everything is a built-in expression. Lines travel as hashes, and texts are edited where they lie by line number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import once, coalesce_zero
from tierflow.llm.rows import join_results, row_key, split_on_whitespace
from tierflow.operators.skew import join_lookup
from tierflow.sources.scratch import ScratchSpace, materialize

_TOKEN_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s\d]*+\d\S*+"
_MASK_TOKEN = "0"


@dataclass(frozen=True)
class TemplateTree:
    """How lines are parsed.

    Below the token count, the tree branches on ``leading_tokens`` tokens, which can therefore vary only in their
    digits. Two lines have the same template only if they agree in the share ``similarity`` of their positions.
    """

    leading_tokens: int = 2
    similarity: float = 0.7

    def __post_init__(self) -> None:
        if self.leading_tokens < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "the tree needs a leading token, and a similarity above 0 and at most 1"
            )


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    min_documents: int = 3,
    short_words: int = 50,
    keep_first: bool = True,
) -> DataFrame:
    """Remove from ``text`` the lines whose template recurs in ``min_documents`` documents, and add ``lines_removed``.

    A line of more than ``short_words`` words does not recur by chance, so two documents are enough for it.

    Documents with identical texts count as one and are edited alike, since whole copies are no boilerplate. With
    ``keep_first``, the document with the smallest id keeps its lines of a template, so no passage is lost entirely.
    Lines end at a line feed. Blank lines always stay, a null text stays null, and a text may become empty.
    """
    texts = documents.select(row_key().alias("key"), "text")
    enough = F.when(F.col("is_long"), min(2, min_documents)).otherwise(min_documents)
    with ScratchSpace(documents.sparkSession, "lines") as scratch:
        lines = scratch.store(_parse_lines(texts, tree, short_words))
        varies = F.min("variant") != F.max("variant")
        leaves = lines.groupBy("leaf", "is_long").agg(
            F.count("*").alias("lines"), varies.alias("varies")
        )
        crowded = scratch.store(
            leaves.filter(F.col("lines") >= enough).select("leaf", "varies")
        )
        lines = scratch.store(join_lookup(lines, crowded, ["leaf"], "inner"))

        templates = _extract_templates(texts, lines.filter("varies"), tree, scratch)
        template = F.xxhash64("leaf", F.coalesce("constants", "variant")).alias(
            "template"
        )
        lines = join_lookup(lines, templates, ["leaf", "variant"]).select(
            "key", "number", "is_long", template
        )

        recurring = scratch.store(_find_recurring_templates(lines, enough))
        unwanted = join_lookup(lines, recurring, ["template"], "inner")
        if keep_first:
            unwanted = unwanted.filter(F.col("key.content") != F.col("first_content"))
        numbers = unwanted.groupBy("key").agg(
            F.sort_array(F.collect_set("number")).alias("lines_removed")
        )
        edits = join_results(
            documents, row_key(), materialize(numbers, "recurring-lines")
        )

    removed = F.col("lines_removed")
    text = F.when(removed.isNull(), F.col("text")).otherwise(
        _remove_lines(F.col("text"), removed)
    )
    return edits.withColumns(
        {"text": text, "lines_removed": coalesce_zero(F.array_size(removed))}
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _tokenize_line(line: Column) -> Column:
    """A line's tokens, with those that hold a digit masked. A line without any other word stands only for itself."""
    has_plain_word = line.rlike(r"(?<!\S)[^\s\d\p{L}]*+\p{L}[^\s\d]*+(?!\S)")
    masked = F.when(
        line.rlike(r"\d") & has_plain_word,
        F.regexp_replace(line, _TOKEN_WITH_DIGIT_PATTERN, _MASK_TOKEN),
    )
    return split_on_whitespace(masked.otherwise(line))


def _parse_lines(texts: DataFrame, tree: TemplateTree, short_words: int) -> DataFrame:
    """Each line that is not blank: its document's ``key``, its ``number``, ``leaf``, ``variant`` and ``is_long``."""
    lines = texts.select(
        "key", F.posexplode_outer(_split_lines("text")).alias("number", "line")
    )
    tokenized = lines.filter(F.col("line").rlike(r"\S")).select(
        "key", "number", _tokenize_line(F.col("line")).alias("tokens")
    )
    leaf = F.xxhash64(F.array_size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    is_long = (F.array_size("tokens") > short_words).alias("is_long")
    return tokenized.select(
        "key",
        "number",
        leaf.alias("leaf"),
        F.xxhash64("tokens").alias("variant"),
        is_long,
    )


def _extract_templates(
    texts: DataFrame, lines: DataFrame, tree: TemplateTree, scratch: ScratchSpace
) -> DataFrame:
    """A hash of the ``constants`` of each ``leaf`` and ``variant`` that shares enough tokens with other variants."""
    examples = lines.groupBy("leaf", "variant").agg(
        F.min(F.struct("key", "number")).alias("at")
    )
    wanted = examples.groupBy("at.key").agg(
        F.collect_list(F.struct("leaf", "variant", "at.number")).alias("wanted")
    )
    found = join_lookup(texts, scratch.store(wanted), ["key"], "inner", sieve=True)
    texted = once(
        _split_lines("text"),
        lambda own: F.transform(
            "wanted", lambda at: at.withField("line", own[at.number])
        ),
    )
    variants = (
        found.select(F.inline_outer(texted))
        .select("leaf", "variant", "line")
        .distinct()
    )

    tokenized = scratch.store(variants).select(
        "leaf", "variant", _tokenize_line(F.col("line")).alias("tokens")
    )
    needed = F.ceil(F.round(F.array_size("tokens") * tree.similarity, 6)).cast("int")
    voters = _filter_candidate_variants(
        tokenized.withColumn("needed", needed), tree, scratch
    )
    cells = voters.select(
        "leaf",
        "variant",
        "needed",
        F.posexplode_outer("tokens").alias("position", "token"),
    )
    cells = scratch.store(
        cells.withColumn("cell", F.xxhash64("leaf", "position", "token")).drop(
            "position", "token"
        )
    )
    shared = scratch.store(
        cells.groupBy("cell")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") > 1)
    )

    votes = F.sort_array(F.collect_list(F.struct("support", "cell")), asc=False)
    voted = (
        join_lookup(cells, shared, ["cell"], "inner")
        .groupBy("leaf", "variant", "needed")
        .agg(votes.alias("votes"))
    )
    least_support = F.element_at("votes", F.col("needed"))["support"]
    constants = F.sort_array(
        F.filter("votes", lambda vote: vote["support"] >= least_support)["cell"]
    )
    similar = voted.filter(F.array_size("votes") >= F.col("needed"))
    return scratch.store(
        similar.select("leaf", "variant", F.xxhash64(constants).alias("constants"))
    )


def _filter_candidate_variants(
    variants: DataFrame, tree: TemplateTree, scratch: ScratchSpace
) -> DataFrame:
    """Leave out the ``variants`` that are in their leaf by chance, as ever more lines are in a larger corpus.

    Two lines that differ in at most d positions agree in a whole block once they are cut into d + 1 blocks.
    """
    size = F.array_size("tokens").cast("bigint")
    block = F.col("block")
    blocks = size - F.col("needed") + 1
    rest = F.greatest(size - tree.leading_tokens, F.lit(0))
    start, end = (
        F.floor(edge * rest / blocks).cast("int") for edge in (block, block + 1)
    )
    content = F.xxhash64(
        "leaf", block, F.slice("tokens", start + tree.leading_tokens + 1, end - start)
    )
    cut = variants.withColumn(
        "block", F.explode_outer(F.sequence(F.lit(0), blocks - 1))
    )
    cut = scratch.store(cut.select("variant", content.alias("content")))
    shared = scratch.store(
        cut.groupBy("content").count().filter(F.col("count") > 1).select("content")
    )
    matched = scratch.store(
        join_lookup(cut, shared, ["content"], "left_semi").select("variant").distinct()
    )
    return join_lookup(variants, matched, ["variant"], "left_semi")


def _find_recurring_templates(lines: DataFrame, enough: Column) -> DataFrame:
    """The templates found in enough different texts, each with the ``first_content``: the text of the smallest id."""
    per_text = lines.groupBy("template", "is_long", "key.content").agg(
        F.min("key.doc_id").alias("doc_id")
    )
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "content"))["content"]
    counted = per_text.groupBy("template", "is_long").agg(
        F.count("*").alias("texts"), first.alias("first_content")
    )
    return counted.filter(F.col("texts") >= enough).select("template", "first_content")


def _remove_lines(text: Column, numbers: Column) -> Column:
    """Join the stretches of lines between the sorted ``numbers``, in time linear in the text."""

    def stretches(lines: Column) -> Column:
        before = F.array_prepend(numbers, -1)
        after = F.array_append(numbers, F.array_size(lines))
        return F.zip_with(
            before, after, lambda low, high: F.slice(lines, low + 2, high - low - 1)
        )

    return F.array_join(F.flatten(once(_split_lines(text), stretches)), "\n")
