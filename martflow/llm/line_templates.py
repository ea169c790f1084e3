"""Recurring lines across documents, found with a template tree like those for log files.

A line's place in the tree is given by its number of tokens and its first tokens, with
tokens that hold digits taken as variable.  Below such a leaf, a token stays part of the
template where a good share of the leaf's documents have it at that position; other tokens
are variable fields.  A line that recurs as it stands is a template of its own.  A template
that many different documents use is boilerplate, and its lines go.

Edited copies of one document share all their lines without any of them being
boilerplate.  So the texts that use a template are compared by what else they hold, and
those alike count as one.

A long line that a few unlike documents share word for word is a copied passage.  One of
them keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from martflow.llm.tables import stored

FIELD = "<*>"
# Texts are alike when all smallest hashes of one band agree: nearly always at a Jaccard
# similarity of 0.8 of their word pairs, rarely at 0.2.
BANDS = 8
BAND_SIZE = 3
SKETCH = [f"low{k}" for k in range(BANDS * BAND_SIZE)]
# Each constant puts the hashes in another order; multiples of the golden ratio lie far apart.
_ORDERS = [(k * 0x9E3779B9 & 0xFFFFFFFF) - 2**31 for k in range(len(SKETCH))]


def tokens_of(line: Column) -> Column:
    """Tokens between spaces, those with a digit replaced by a variable field."""
    # The search for tokens is slow where there are none.
    return F.split(F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ 0-9]*[0-9][^ ]*", FIELD)).otherwise(line), " ")


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def line_sketches(keyed: DataFrame) -> DataFrame:
    """Each line's hash, number of words, and smallest hashes of its word pairs in several orders."""
    lines = keyed.select("text_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    words = lines.select("text_key", "position", F.xxhash64("line").alias("line"), F.split("line", " ").alias("word"))
    pairs = words.select("text_key", "position", "line", F.size("word").alias("words"),
                         F.explode(F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("next"))).alias("pair"))
    pairs = pairs.withColumn("pair", F.hash("pair"))
    return pairs.groupBy("text_key", "position").agg(
        F.min("line").alias("line"), F.min("words").alias("words"), *(F.min(F.col("pair").bitwiseXOR(F.lit(order))).alias(low) for low, order in zip(SKETCH, _ORDERS)))


def text_families(uses: DataFrame, sketches: DataFrame) -> DataFrame:
    """Family of each text among those that use the same template.

    ``uses`` has ``template``, ``text_key`` and ``position``.  Texts are compared without
    the lines of that template.  A text's family is the smallest key of the texts like it,
    so a family of any size has one name, or a few.
    """
    sketches = sketches.join(uses.select("text_key").distinct(), "text_key", "left_semi")
    parts = sketches.join(uses, ["text_key", "position"], "left").groupBy("text_key", "template")
    parts = parts.agg(*(F.min(low).alias(low) for low in SKETCH))
    text = Window.partitionBy("text_key")
    before = text.orderBy(F.asc("template")).rowsBetween(Window.unboundedPreceding, -1)
    after = text.orderBy(F.desc("template")).rowsBetween(Window.unboundedPreceding, -1)
    rest = parts.select("text_key", "template", *(F.least(F.min(low).over(before), F.min(low).over(after)).alias(low) for low in SKETCH))
    bands = [F.xxhash64("template", F.lit(k), *SKETCH[k * BAND_SIZE:(k + 1) * BAND_SIZE]) for k in range(BANDS)]
    bands = stored(rest.where("template is not null").select("template", "text_key", F.explode(F.array(*bands)).alias("band")), "line-surroundings")
    alike = bands.groupBy("band").agg(F.min("text_key").alias("family"), F.max("text_key").alias("last")).where("family < last")
    return (bands.join(alike.select("band", "family"), "band", "left").groupBy("template", "text_key")
            .agg(F.coalesce(F.min("family"), "text_key").alias("family")))


def copied_lines(sketches: DataFrame, min_words: int) -> DataFrame:
    """Places of lines of ``min_words`` words or more that texts of another family keep."""
    lines = sketches.where(F.col("words") >= min_words).select("text_key", "position", F.col("line").alias("template"))
    shared = lines.groupBy("template").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first < last")
    uses = stored(lines.join(shared.select("template"), "template"), "shared-lines")
    families = stored(text_families(uses, sketches), "shared-line-families")
    kept = families.groupBy("template").agg(F.min("family").alias("kept"), F.max("family").alias("last")).where("kept < last")
    others = families.join(kept.select("template", "kept"), "template").where("family != kept")
    return uses.join(others.select("template", "text_key"), ["template", "text_key"]).select("text_key", "position")


def drop_recurring_lines(documents: DataFrame, min_documents: int = 10, depth: int = 3, fixed_share: float = 0.25,
                         constant: float = 0.5, copied_words: int = 10) -> DataFrame:
    """Remove lines whose template at least ``min_documents`` different texts use.

    Short lines recur by chance as a corpus grows, so a template of n tokens must also stand
    in one of 10**(n + 1) documents: "Thanks." in one of a hundred, a line of eight
    tokens in ``min_documents`` of up to 10**10.

    ``depth`` leading tokens and the token count choose the leaf.  A token is fixed if at
    least ``min_documents`` texts and the share ``fixed_share`` of those in the leaf have it
    in its place, so a field with few or many values is variable in a corpus of any size.
    All lines that are not blank count, however short or long they are; at least the share
    ``constant`` of a template's tokens must be fixed.
    Texts that are alike apart from the template count once, so copies of one document,
    edited or not, make none of its lines boilerplate.  A line of ``copied_words`` words or
    more that fewer texts share word for word stays in one of them and its near copies.  A text made of recurring lines only is left whole: it is for a
    document-level operator to judge.  Returns all input columns with the new ``text``,
    but any named ``text_key`` or ``dropped``, and ``n_lines`` and ``n_dropped``; a null text stays null and has no lines.

    The steps move hashes and counts, not texts: only lines in leaves that enough
    documents share are looked at token by token.
    """
    documents = documents.drop("n_lines", "n_dropped", "text_key", "dropped")
    text = F.col("text").cast("string")
    keyed = documents.withColumn("text_key", F.xxhash64(text))
    lines = keyed.select("text_key", F.posexplode(F.split(text, "\n")).alias("position", "line"))
    lines = lines.where(~is_blank(F.col("line")))
    lines = lines.select("text_key", "position", tokens_of(F.col("line")).alias("tokens"))
    lines = lines.withColumn("leaf", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth)))

    leaves = lines.select("leaf", "text_key").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents)
    leaves = stored(leaves.withColumnRenamed("count", "leaf_texts"), "template-leaves")
    lines = lines.join(leaves, "leaf").withColumn("line", F.xxhash64("leaf", "tokens"))
    shared = stored(lines, "template-lines")

    # Different lines are looked at once, with the number of texts that have them.  Lines and
    # their tokens move as hashes: a long line has many tokens.
    texts = shared.select("line", "text_key").distinct().groupBy("line").agg(F.count("*").alias("texts"))
    whole = shared.select("line", "leaf", "leaf_texts", "tokens").dropDuplicates(["line"]).join(texts, "line")
    whole = stored(whole.withColumn("size", F.size("tokens")), "different-lines")
    fields = whole.select("line", "leaf", "leaf_texts", "texts", "size", F.posexplode("tokens").alias("place", "token"))
    fields = fields.where(F.col("token") != FIELD).withColumn("field", F.xxhash64("leaf", "place", "token"))
    common = fields.groupBy("field").agg(F.sum("texts").alias("uses"), F.max("leaf_texts").alias("leaf_texts"))
    common = common.where((F.col("uses") >= min_documents) & (F.col("uses") >= fixed_share * F.col("leaf_texts")))
    itself = F.col("texts") >= min_documents
    fixed = fields.where(~itself).select("field", "line", "size").join(common.select("field"), "field")
    templates = fixed.groupBy("line", "size").agg(F.array_sort(F.collect_list("field")).alias("template"))
    # Stored, so that the join below starts from a plain small table and a line that very
    # many texts have can be split over tasks.
    templates = templates.where(F.size("template") >= constant * F.col("size"))
    templates = templates.select("line", F.xxhash64("template").alias("template"), "size")
    words = F.size(F.filter("tokens", lambda token: token != FIELD))
    alike = whole.where(itself & (words >= constant * F.col("size"))).select("line", F.col("line").alias("template"), "size")
    templates = stored(templates.unionByName(alike), "line-templates")
    lines = shared.select("line", "text_key", "position").join(templates, "line").select("text_key", "position", "template", "size")
    lines = stored(lines.distinct(), "template-uses")
    often = lines.groupBy("template").agg(F.count_distinct("text_key").alias("texts"), F.max("size").alias("size"))
    chance = documents.select(F.count("*").cast("double")).scalar() * F.pow(F.lit(0.1), F.col("size") + 1)
    often = often.withColumn("least", F.greatest(F.lit(float(min_documents)), chance)).where("texts >= least")
    # Stored like the templates above, so that a very frequent one can be split as well.
    often = stored(often.select("template", "least"), "frequent-templates")
    lines = stored(lines.join(often, "template").select("text_key", "position", "template"), "frequent-template-uses")
    sketches = stored(line_sketches(keyed.select("text_key", text.alias("text"))), "line-sketches")
    families = text_families(lines, sketches)
    recurring = families.groupBy("template").agg(F.count_distinct("family").alias("families"))
    recurring = stored(recurring.join(often, "template").where("families >= least").select("template"), "recurring-templates")
    drops = lines.join(recurring, "template").select("text_key", "position").unionByName(copied_lines(sketches, copied_words))
    drops = drops.groupBy("text_key").agg(F.collect_set("position").alias("dropped"))
    drops = stored(drops, "template-drops")

    all_lines = F.split(text, "\n")
    kept = F.filter(all_lines, lambda line, i: ~F.array_contains("dropped", i))
    emptied = F.forall(kept, is_blank)
    n_dropped = F.when(F.col("dropped").isNull() | emptied, 0).otherwise(F.size("dropped")).cast("long")
    # A merge join at every size: the table of drops grows with the documents.
    return (keyed.join(drops.hint("merge"), "text_key", "left")
            .withColumn("n_lines", F.coalesce(F.size(all_lines), F.lit(0)).cast("long"))
            .withColumn("n_lines", F.when(text.isNull(), 0).otherwise(F.col("n_lines")).cast("long"))
            .withColumn("n_dropped", n_dropped)
            .withColumn("text", F.when(F.col("n_dropped") > 0, F.array_join(kept, "\n")).otherwise(text))
            .select(*documents.columns, "n_lines", "n_dropped"))
