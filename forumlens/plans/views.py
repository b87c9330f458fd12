"""Ad-hoc SQL over the named intermediate results of the community analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import cohorts, graph
from forumlens.plans.community import complete_posts

# The default question asked of the views: per join-year cohort, how many
# authors there are and how many triangles they sit in.
DEFAULT_SQL = """
SELECT CASE WHEN y.year >= 2011 THEN 'younger'
            WHEN y.year < 2011 THEN 'older' END AS cohort,
       COUNT(*) AS authors,
       SUM(t.count) AS triangles
FROM (SELECT author, MIN(year) AS year FROM join_years WHERE year IS NOT NULL GROUP BY author) y
JOIN vertices v ON v.author = y.author
JOIN triangle_counts t ON t.id = v.id
GROUP BY 1
ORDER BY 1
"""


def query_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``sql``.

    The views stay lazy: Catalyst plans the SQL together with the plans
    behind the views, pushing filters and pruning columns into them.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def analysis_views(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The named results: vertices, edges, triangle_counts, join_years, year_counts."""
    complete = complete_posts(spark, base)
    vertices, edges = graph.coposting_graph(complete)
    years = cohorts.author_join_years(complete)
    return {
        "vertices": vertices,
        "edges": edges,
        "triangle_counts": graph.triangle_counts(vertices, edges),
        "join_years": years,
        "year_counts": cohorts.authors_per_year(years),
    }


def query_analysis_views(spark: SparkSession, base: str, sql: str = DEFAULT_SQL) -> DataFrame:
    return query_views(spark, analysis_views(spark, base), sql)
