"""Term associations with articles, codes, years and other terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    lag,
    lit,
    log,
    rint,
    struct,
    substring_index,
    transform,
    when,
    year,
)

from topicmill.functions.text import mask_stopwords, tokenize
from topicmill.operators.articles import FILE_KEYS
from topicmill.operators.bounded import lookup_join
from topicmill.operators.cooccurrence import count_term_pairs
from topicmill.operators.ranking import top_per_group
from topicmill.operators.stopwords import english_stopwords
from topicmill.operators.terms import term_stats
from topicmill.operators.vectors import explode_vectors
from topicmill.plans import inputs
from topicmill.sources.scratch import materialize

KEYWORDS_PER_ARTICLE = 10
PARTNERS_PER_TERM = 10
MARKERS_PER_CODE = 20
MIN_SHARED_DOCUMENTS = 5


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top ten vocabulary terms by TF-IDF score."""
    corpus = inputs.build_article_corpus(spark, data_dir)
    idf = log((corpus.n_docs + 1) / (col("df") + 1)).alias("rarity")
    scored = (
        explode_vectors(corpus.vectors, FILE_KEYS)
        .join(corpus.vocabulary.lookup("term_id", "term", idf), "term_id")
        .withColumn("score", col("n") * col("rarity"))
    )
    # Compare scores to nine decimals so floating-point error in the log does not affect ranking.
    order_by = [rint(col("score") * 1e9).desc(), "term"]
    top_terms = top_per_group(scored, FILE_KEYS, order_by, KEYWORDS_PER_ARTICLE)
    return top_terms.select(*FILE_KEYS, "rank", "term", "n", "score")


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's top ten co-occurring terms in abstracts, ranked by lift."""
    corpus = inputs.build_abstract_corpus(spark, data_dir)
    symmetric_pairs = array(
        struct("term_id", "partner_id"),
        struct(col("partner_id").alias("term_id"), col("term_id").alias("partner_id")),
    )
    terms = corpus.vocabulary.lookup("term_id", "term", "df")
    pairs = (
        count_term_pairs(corpus, MIN_SHARED_DOCUMENTS)
        .select("n_both", inline(symmetric_pairs))
        .join(terms.toDF("partner_id", "partner", "partner_df"), "partner_id")
    )
    # For a given term, lift is proportional to this ratio. Doubles distinguish all such ratios for
    # denominators below 2 ** 26; larger ones need a slower decimal type with 25 decimal places.
    sort_key = col("n_both") / col("partner_df")
    if corpus.n_docs >= 1 << 26:
        sort_key = col("n_both").cast("decimal(13)") / col("partner_df").cast(
            "decimal(24)"
        )
    top_pairs = top_per_group(
        pairs, ["term_id"], [sort_key.desc(), "partner"], PARTNERS_PER_TERM
    )
    df_product = col("df").cast("double") * col("partner_df")
    lift = (float(corpus.n_docs) * col("n_both") / df_product).alias("lift")
    return top_pairs.join(terms, "term_id").select(
        "term", "rank", "partner", "n_both", lift
    )


def phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur in at least five articles, with their lift.

    Each bigram is encoded as one space-separated term and counted in the same pass as unigrams.
    """
    tokens = inputs.read_articles(spark, data_dir).select(
        tokenize("text").alias("tokens")
    )
    masked_tokens = tokens.select(
        mask_stopwords("tokens", english_stopwords()).alias("gapped")
    )
    bigrams = transform(
        "gapped",
        lambda term, position: concat(term, lit(" "), get("gapped", position + 1)),
    )
    stats = term_stats(
        masked_tokens.select(array_compact(concat("gapped", bigrams)).alias("terms"))
    )
    is_bigram = col("term").contains(" ")
    meets_min_df = col("df") >= MIN_SHARED_DOCUMENTS
    stats = materialize(stats.where(~is_bigram | meets_min_df), "term_stats")
    n_terms = stats.where(~is_bigram).agg(F.sum("tf").cast("double")).first()[0]
    unigrams = stats.where(~is_bigram & meets_min_df).select("term", "tf")
    lift = col("n") * n_terms / (col("first_tf").cast("double") * col("second_tf"))
    bigrams = stats.where(is_bigram).select(
        "term",
        substring_index("term", " ", 1).alias("first_term"),
        substring_index("term", " ", -1).alias("second_term"),
        col("tf").alias("n"),
        "df",
    )
    for side in ("first", "second"):
        tf_lookup = unigrams.toDF(f"{side}_term", f"{side}_tf")
        bigrams = lookup_join(bigrams, tf_lookup, [f"{side}_term"], spread_by="term")
    return bigrams.select("first_term", "second_term", "n", "df", lift.alias("lift"))


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly share of abstracts using each vocabulary term, and the prior-year share."""
    corpus = inputs.build_abstract_corpus(spark, data_dir, "published")
    dated_docs = corpus.vectors.select(
        year("published").alias("pub_year"), "term_ids"
    ).dropna()
    year_counts = dated_docs.groupBy("pub_year").agg(count("*").alias("n_docs"))
    previous_year_counts = year_counts.select(
        (col("pub_year") + 1).alias("pub_year"), col("n_docs").alias("previous_docs")
    )
    window = Window.partitionBy("term_id").orderBy("pub_year")
    used_previous_year = lag("pub_year").over(window) == col("pub_year") - 1
    # Both count tables have one row per year, so they are small enough to broadcast.
    return (
        dated_docs.select("pub_year", explode("term_ids").alias("term_id"))
        .groupBy("term_id", "pub_year")
        .agg(count("*").alias("df"))
        .withColumn(
            "previous_df", when(used_previous_year, lag("df").over(window)).otherwise(0)
        )
        .join(broadcast(year_counts), "pub_year")
        .join(broadcast(previous_year_counts), "pub_year", "left")
        .join(corpus.vocabulary.lookup("term_id", "term"), "term_id")
        .select(
            "term",
            "pub_year",
            "df",
            "n_docs",
            (col("df") / col("n_docs")).alias("share"),
            (col("previous_df") / col("previous_docs")).alias("previous_share"),
        )
    )


def code_marker_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most over-represented terms for each code, ranked by chi-square."""
    corpus = inputs.build_abstract_corpus(spark, data_dir, "code")
    labelled_docs = corpus.vectors.where(col("code").isNotNull())
    n_docs = labelled_docs.count()
    contingency_counts = (
        labelled_docs.select("code", explode("term_ids").alias("term_id"))
        .groupBy("code", "term_id")
        .agg(count("*").alias("df_in_code"))
        .withColumn(
            "term_docs", F.sum("df_in_code").over(Window.partitionBy("term_id"))
        )
        .join(labelled_docs.groupBy("code").agg(count("*").alias("code_docs")), "code")
    )
    # Compute ad - bc of the 2x2 contingency table. Decimals keep its sign exact at any corpus size.
    determinant = (
        col("df_in_code").cast("decimal(18)") * n_docs
        - col("term_docs").cast("decimal(18)") * col("code_docs")
    ).cast("double")
    term_docs = col("term_docs").cast("double")
    code_docs = col("code_docs").cast("double")
    marginal_product = (
        term_docs * (n_docs - term_docs) * code_docs * (n_docs - code_docs)
    )
    scored = (
        contingency_counts.where(determinant > 0)
        .withColumn("chi_square", n_docs * determinant * determinant / marginal_product)
        .withColumn("df_elsewhere", col("term_docs") - col("df_in_code"))
        .join(corpus.vocabulary.lookup("term_id", "term"), "term_id")
    )
    top_terms = top_per_group(
        scored, ["code"], [desc("chi_square"), "term"], MARKERS_PER_CODE
    )
    return top_terms.select(
        "code", "rank", "term", "df_in_code", "df_elsewhere", "chi_square"
    )
