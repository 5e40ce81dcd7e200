"""DuckDB SQL for the document sets and term tables shared by the other ``*_sql`` modules.

The constants and functions provide common table expressions (CTEs) and their building blocks. The
SQL is deliberately simple and independent of the Spark code, so each can validate the other.
"""

from __future__ import annotations

WHITESPACE_CHARS = r" \t\n\x0B\f\r"

# A copy of Spark's default English stop words, which DuckDB cannot load.
_ENGLISH_STOPWORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
"""

ENGLISH = f"english AS (SELECT unnest(string_split($${' '.join(_ENGLISH_STOPWORDS.split())}$$, ' ')) AS word)"


def words(text: str) -> str:
    """Return SQL that splits text on whitespace into a list of non-empty words."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def lower(text: str) -> str:
    """Return SQL that lowercases text, adding the dotted I and final sigma rules DuckDB lacks."""
    dotted_i_expr = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\p{{L}})Σ($|\P{{L}})', '\1ς\2', 'g'))"


def clean_text_sql(text: str) -> str:
    """Return SQL that cleans text, first replacing short words with periods to avoid lookarounds."""
    return rf"""regexp_replace(
        coalesce(array_to_string(list_transform(
            regexp_extract_all({text}, '(?:[\p{{L}}\p{{Nd}}]\p{{Mn}}*|_)+|[^\p{{L}}\p{{Nd}}_]+'),
            lambda run: if(regexp_full_match(run, '\p{{L}}{{1,2}}'), '.', run)), ''), ''),
        '([?.,;!:\\()]|\p{{Nd}}{{4}})[{WHITESPACE_CHARS}]*', ' ', 'g')"""


def tokenize_sql(text: str) -> str:
    """Return SQL that converts raw text to a list of tokens."""
    return words(lower(clean_text_sql(text)))


def counts(
    cte_name: str, documents_table: str, stopwords_table: str = "english"
) -> str:
    """Return a CTE with one row per document and term: the non-text columns plus ``term, n``."""
    return f"""{cte_name} AS (
        SELECT *, count(*) AS n
        FROM (SELECT * EXCLUDE (text), unnest({tokenize_sql("text")}) AS term FROM {documents_table})
        WHERE term NOT IN (SELECT word FROM {stopwords_table})
        GROUP BY ALL)"""


def vocabulary(
    cte_name: str,
    counts_table: str,
    documents_table: str,
    size: int = 10_000,
    min_df: int = 5,
    max_df: float = 0.8,
) -> str:
    """Return a vocabulary CTE with columns ``term_id, term, tf, df``."""
    return f"""{cte_name} AS (
        SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INT AS term_id, *
        FROM (SELECT term, sum(n)::BIGINT AS tf, count(*) AS df FROM {counts_table} GROUP BY term)
        WHERE df BETWEEN {min_df} AND {max_df} * (SELECT count(*) FROM {documents_table})
        QUALIFY term_id < {size})"""


STOP_LISTS = rf"""{ENGLISH},
    listed AS (
        SELECT file_name, unnest({words(r"regexp_replace(line, '^[\x00-\x20]*\|', '')")}) AS word
        FROM stopword_lines),
    extra AS (SELECT DISTINCT file_name, {lower("word")} AS word FROM listed),
    custom AS (SELECT word FROM english UNION SELECT word FROM extra)"""

ARTICLES = """files AS (
        SELECT journal, file_name, string_agg(line, ' ' ORDER BY line_no) AS content,
            count(*) AS n_lines
        FROM (SELECT DISTINCT * FROM article_lines)
        GROUP BY journal, file_name),
    articles AS (
        SELECT journal, file_name, string_split(content, '====')[3] AS text
        FROM files
        WHERE text IS NOT NULL)"""

_QUOTED_FIELD = r'"((?:\\["\\]|[^"])*)'

RECORDS = rf"""filled_lines AS (
        SELECT file_name, line_no,
            list_transform(
                regexp_extract_all(' ' || line, ' ((?:{_QUOTED_FIELD})?[^ ]*)', 1),
                lambda field: nullif(if(
                    starts_with(field, '"'),
                    regexp_replace(regexp_extract(field, '{_QUOTED_FIELD}', 1), '\\(["\\])', '\1', 'g'),
                    field), '')) AS fields,
            line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
        FROM (SELECT DISTINCT * FROM coded_lines)
        WHERE regexp_matches(line, '[^{WHITESPACE_CHARS}]')),
    headers AS (SELECT file_name, len(fields)::INT AS width FROM filled_lines WHERE is_header),
    records AS (
        SELECT file_name, line_no, fields[1] AS code, fields[2] AS text, len(fields) > 2 AS was_cut
        FROM filled_lines JOIN headers USING (file_name)
        WHERE width = 2 AND NOT is_header),
    coded AS (SELECT * EXCLUDE (was_cut) FROM records WHERE text IS NOT NULL)"""

DELIVERIES = r"""deliveries AS (SELECT DISTINCT * FROM article_deliveries),
    readable AS (
        SELECT delivery_id, journal, file_name, regexp_replace(content, '^\x{FEFF}', '') AS whole
        FROM deliveries
        WHERE whole <> '' AND left(file_name, 1) NOT IN ('_', '.')),
    delivered_lines AS (
        SELECT delivery_id, generate_subscripts(lines, 1)::INT AS line_no, journal, file_name,
            unnest(lines) AS line
        FROM (
            SELECT *, string_split(
                regexp_replace(regexp_replace(whole, '\r\n?', chr(10), 'g'), '\n\z', ''), chr(10)
            ) AS lines
            FROM readable)),
    delivered AS (
        SELECT delivery_id, string_split(string_agg(line, ' ' ORDER BY line_no), '====')[3] AS text
        FROM delivered_lines
        GROUP BY delivery_id
        HAVING text IS NOT NULL),
    winners AS (
        SELECT *, count(*) OVER (PARTITION BY journal, file_name) AS n_versions
        FROM deliveries LEFT JOIN delivered USING (delivery_id)
        QUALIFY row_number() OVER (
            PARTITION BY journal, file_name ORDER BY modified_at DESC, delivery_id DESC) = 1)"""

ABSTRACTS = "texts AS (SELECT * FROM abstracts WHERE text IS NOT NULL)"

ABSTRACT_CORPUS = f"""{ABSTRACTS},
    {counts("abstract_counts", "texts")},
    {vocabulary("abstract_vocabulary", "abstract_counts", "texts")},
    abstract_vectors AS (SELECT * FROM abstract_counts JOIN abstract_vocabulary USING (term))"""

ARTICLE_CORPUS = f"""{ARTICLES},
    {counts("article_counts", "articles")},
    {vocabulary("article_vocabulary", "article_counts", "articles")},
    article_vectors AS (SELECT * FROM article_counts JOIN article_vocabulary USING (term))"""
