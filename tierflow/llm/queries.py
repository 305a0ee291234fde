"""Ready-to-run queries over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Each query applies one operator with its production settings to a full table and returns a report without the texts.
Queries that can be expressed in SQL have an equivalent DuckDB statement, which the tests use as a reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.columns import is_finite
from tierflow.llm import recipe
from tierflow.llm.exact_dedup import mark_exact_duplicates
from tierflow.llm.licenses import scan_licenses, train_license_classifier
from tierflow.llm.line_dedup import drop_recurring_lines
from tierflow.llm.near_dedup import mark_near_duplicates
from tierflow.llm.packing import explode_pieces
from tierflow.llm.rows import text_or_empty
from tierflow.llm.sharding import assign_shards
from tierflow.llm.top_k import top_inner_products
from tierflow.sources.files import read_dataset

SHARDS = 8
NEIGHBOURS = 10
QUERY_SPACING = 100
STEPS_PER_UNIT = 1024


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the number removed per document."""
    cleaned = drop_recurring_lines(read_dataset(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, with one row per detected notice, or a single row if it has none."""
    documents = read_dataset(spark, data_dir, "documents")
    scanned = scan_licenses(documents, train_license_classifier(documents))
    return scanned.select("doc_id", "license", F.inline_outer("notices"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th id, flooring components to steps of 1/1024."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(is_finite(x), F.floor(STEPS_PER_UNIT * x.cast("double"))),
    )
    vectors = read_dataset(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS, skip_own_id=True)


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({STEPS_PER_UNIT} * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % {QUERY_SPACING} = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBOURS}
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under the trusted-text model, its language's threshold and a ``kept`` flag."""
    marked = recipe.mark_quality_from_labels(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "labels"),
    )
    return marked.select(
        "doc_id", "lang", "words", "perplexity", "max_perplexity", "repetition", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its tokens."""
    return explode_pieces(
        recipe.pack_corpus(read_dataset(spark, data_dir, "documents"))
    ).drop("tokens")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among those with identical text after whitespace normalization."""
    marked = mark_exact_duplicates(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("normalized_text", 256).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards with equal row counts, stratified by source."""
    sharded = assign_shards(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text", "source"),
        SHARDS,
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    marked = mark_near_duplicates(read_dataset(spark, data_dir, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate needed to match the target mixture."""
    with_rates = recipe.rate(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "labels"),
    )
    share_cols = [
        F.col("posteriors")[domain].alias(f"share_{domain}")
        for domain in recipe.MIXTURE.weights
    ]
    return with_rates.select(
        "doc_id", "source", "tokens", *share_cols, "rate", "copies"
    )
