"""DuckDB SQL reference implementations of the graph analyses, used in tests to validate the Spark jobs.

Approximate aggregates and ML models have no single expected result, so their tests check error bounds instead.
"""

CLUSTERS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT account_rk, partner FROM (
        SELECT debet_account_rk AS account_rk, credit_account_rk AS partner, oper_date FROM ft_posting_f
        UNION SELECT credit_account_rk, debet_account_rk, oper_date FROM ft_posting_f
    ) WHERE account_rk <> partner GROUP BY ALL HAVING count(*) >= 5
), reached AS (
    SELECT account_rk, account_rk AS origin FROM links GROUP BY account_rk HAVING account_rk < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (account_rk) WHERE origin < partner
)
SELECT account_rk, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, links
FROM (SELECT account_rk, min(origin) AS cluster_id FROM reached GROUP BY account_rk)
JOIN (SELECT account_rk, count(*) AS links FROM links GROUP BY account_rk) USING (account_rk)"""

_PAGERANK_ITERATION_CTES = "".join(f""", scores_{step + 1} AS MATERIALIZED (
    SELECT account_rk, out_postings, in_postings, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(out_postings = 0, score, 0)) OVER () / n) AS score
    FROM scores_{step} LEFT JOIN (
        SELECT credit_account_rk AS account_rk, sum(score / out_postings) AS received
        FROM edges JOIN scores_{step} ON account_rk = debet_account_rk GROUP BY credit_account_rk
    ) USING (account_rk)
)""" for step in range(20))

FLOW_RANKS_SQL = f"""
WITH edges AS MATERIALIZED (FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk), scores_0 AS MATERIALIZED (
    SELECT account_rk, count(*) FILTER (account_rk = debet_account_rk) AS out_postings,
           count(*) FILTER (account_rk = credit_account_rk) AS in_postings,
           (count(*) OVER ())::DOUBLE AS n, 1 / n AS score
    FROM (SELECT *, unnest([debet_account_rk, credit_account_rk]) AS account_rk FROM edges) GROUP BY account_rk
){_PAGERANK_ITERATION_CTES}
SELECT account_rk, out_postings, in_postings, score FROM scores_20"""

PAYMENT_TRACE_SQL = """
WITH RECURSIVE largest AS (
    SELECT credit_account_rk AS account_rk, oper_date AS day FROM ft_posting_f
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' AND credit_amount IS NOT NULL
    ORDER BY credit_amount DESC, oper_date, credit_account_rk LIMIT 1
), reached AS (
    FROM largest
    UNION
    SELECT credit_account_rk, oper_date FROM reached JOIN ft_posting_f ON debet_account_rk = account_rk
    WHERE debet_amount > 0 AND oper_date >= day
)
SELECT account_rk, min(day) AS reached_on, account_rk IN (SELECT account_rk FROM largest) AS is_start
FROM reached GROUP BY account_rk"""

BUSIEST_ACCOUNTS_SQL = """
FROM (
    SELECT side, account_rk, count(*) AS postings, (SELECT count(*) FROM ft_posting_f) AS all_postings
    FROM (SELECT unnest(['credit', 'debit']) AS side, unnest([credit_account_rk, debet_account_rk]) AS account_rk
          FROM ft_posting_f)
    GROUP BY side, account_rk
) WHERE postings * 200 >= all_postings"""
