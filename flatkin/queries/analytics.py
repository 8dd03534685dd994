"""Reports on the current trademarks. Fields are projected before deduplicating versions to reduce shuffle size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatkin.operators.versions import get_latest_documents
from flatkin.queries import register
from flatkin.queries.register import OWNERS, TRADEMARKS, extract_distinct_list_strings
from flatkin.workspace import stage

_FILING_TOTALS_SQL = """
    SELECT 3 - bit_count(grouping_id()) AS level, country, code AS ncl_code, filing_year,
           count(DISTINCT trademark_id) AS n_trademarks
    FROM current_trademark LEFT JOIN current_trademark_ncl USING (trademark_id)
    GROUP BY ROLLUP (country, code, filing_year)
"""


def trademark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per trademark. Child lists are aggregated within each document to avoid row fan-out."""
    root = TRADEMARKS.root
    first_assignee = TRADEMARKS.value_type(F.get("assignees", 0))
    columns = {
        "country": root["country"].string(),
        "mark_name": root["mark_name"].string(),
        "serial": root["trademark_source_id"]["serial"].string(),
        "first_assignee": first_assignee["name"].string(),
        "first_city": first_assignee["address"]["city"].string(),
        "n_assignees": F.size("assignees"),
        "n_representatives": F.size(root["representative"].elements()),
        "n_goods": F.size(
            F.flatten(root["ncl"].each(lambda entry: entry["goods"].elements()))
        ),
        "ncl_codes": F.array_join(
            F.sort_array(extract_distinct_list_strings("ncl", "code")), ","
        ),
    }
    documents = register.trademarks(spark, data_dir).withColumn(
        "assignees", root["assignee"].elements()
    )
    return get_latest_documents(documents, **columns).select(
        TRADEMARKS.id_column, *columns
    )


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio counts for each current owner. Aggregates before the join to avoid skew from large owners."""
    trademarks = _load_current_trademarks(
        spark,
        data_dir,
        holders=extract_distinct_list_strings("assignee", "ans_id"),
        codes=extract_distinct_list_strings("ncl", "code"),
        status=TRADEMARKS.root["status"].string(),
        country=TRADEMARKS.root["country"].string(),
    )
    exploded_df = trademarks.withColumn("ans_id", F.explode("holders")).select(
        "*", F.posexplode_outer("codes").alias("at", "code")
    )
    is_first_row = F.coalesce("at", F.lit(0)) == 0
    portfolio_counts = exploded_df.groupBy("ans_id").agg(
        F.count_if(is_first_row).alias("n_trademarks"),
        F.count_if(is_first_row & (F.col("status") == "registered")).alias(
            "n_registered"
        ),
        F.count_distinct("country").cast("int").alias("n_countries"),
        F.count_distinct("code").cast("int").alias("n_classes"),
    )
    owners = get_latest_documents(
        register.owners(spark, data_dir), name=OWNERS.root["name"].string()
    )
    return (
        owners.select(OWNERS.id_column, "name")
        .join(portfolio_counts, "ans_id", "left")
        .fillna(0)
    )


def class_filing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trademarks by country, class and filing year, with rollup subtotals.

    Leaves the temp views ``current_trademark`` and ``current_trademark_ncl`` registered for further queries.
    """
    filing_date = F.regexp_extract(
        TRADEMARKS.root["application_date"].read_as("bigint").cast("string"),
        r"^[0-9]{8}$",
        0,
    )
    trademarks = stage(
        _load_current_trademarks(
            spark,
            data_dir,
            country=TRADEMARKS.root["country"].string(),
            filing_year=F.year(
                F.regexp_replace(filing_date, "(....)(..)(..)", "$1-$2-$3").try_cast(
                    "date"
                )
            ),
            codes=extract_distinct_list_strings("ncl", "code"),
        )
    )
    trademarks.select(
        TRADEMARKS.id_column, "country", "filing_year"
    ).createOrReplaceTempView("current_trademark")
    classes = trademarks.select(TRADEMARKS.id_column, F.explode("codes").alias("code"))
    classes.createOrReplaceTempView("current_trademark_ncl")
    return spark.sql(_FILING_TOTALS_SQL)


def class_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map uscl classes to ncl classes based on their co-occurrence in trademarks."""
    trademarks = _load_current_trademarks(
        spark,
        data_dir,
        uscl=extract_distinct_list_strings("uscl", "code"),
        ncl=extract_distinct_list_strings("ncl", "code"),
    )
    # Append a null sentinel so the same aggregation also yields the trademark total for each uscl class.
    ncl_with_sentinel = F.when(
        F.size("ncl") > 0, F.array_append("ncl", F.lit(None).cast("string"))
    )
    pairs = trademarks.withColumn("uscl_code", F.explode("uscl")).withColumn(
        "ncl_code", F.explode(ncl_with_sentinel)
    )
    counts = pairs.groupBy("uscl_code", "ncl_code").agg(
        F.count("*").alias("n_trademarks")
    )
    uscl_window = Window.partitionBy("uscl_code")
    n_trademarks = F.col("n_trademarks")
    shares = counts.withColumn(
        "share", n_trademarks / F.max(n_trademarks).over(uscl_window)
    )
    rank = F.row_number().over(uscl_window.orderBy(n_trademarks.desc(), "ncl_code"))
    return shares.where(F.col("ncl_code").isNotNull()).withColumn("is_best", rank == 1)


def top_representatives_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each country's ``top_n`` representatives, identified by licence and ranked by trademark count."""
    representatives = TRADEMARKS.root["representative"].each(
        lambda entry: F.struct(
            entry["licence"].string().alias("licence"),
            entry["name"].string().alias("name"),
        )
    )
    trademarks = _load_current_trademarks(
        spark,
        data_dir,
        country=TRADEMARKS.root["country"].string(),
        representatives=representatives,
    )
    exploded_df = trademarks.select(
        "doc_id", "country", F.inline("representatives")
    ).dropna(subset=["country", "licence"])
    totals = exploded_df.groupBy("country", "licence").agg(
        F.count_distinct("doc_id").alias("n_trademarks"), F.min("name").alias("name")
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("n_trademarks"), "licence")
    )
    ranked_df = totals.select(
        "country", rank.alias("place"), "licence", "n_trademarks", "name"
    )
    return ranked_df.where(F.col("place") <= top_n)


def _load_current_trademarks(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return get_latest_documents(register.trademarks(spark, data_dir), **columns)
