-- Months are added one at a time. Each step keeps the best way to cut every prefix of the series so far.
WITH RECURSIVE observed AS (
    SELECT league, strftime(kickoff_ts, '%Y-%m') AS month, unnest(['goals', 'home_win', 'draw']) AS measure,
        unnest([home_goals + away_goals, (result = 'H')::INT, (result = 'D')::INT]) AS x
    FROM match_table
), months AS (
    SELECT league, measure, month, count(*) AS n, sum(x) AS total, row_number() OVER so_far AS place,
        (sum(count(*)) OVER so_far)::DOUBLE AS n_so_far, (sum(sum(x)) OVER so_far)::DOUBLE AS total_so_far
    FROM observed GROUP BY league, measure, month
    WINDOW so_far AS (PARTITION BY league, measure ORDER BY month)
), search AS (
    SELECT league, measure, 2 * var_pop(x) * ln(count(DISTINCT month)) AS cut_cost, count(DISTINCT month) AS length,
        [{'rank': 0e0, 'n_cuts': 0::BIGINT, 'ends': []::BIGINT[], 'cost': 0e0, 'n': 0e0, 'total': 0e0}] AS ways
    FROM observed GROUP BY league, measure
    UNION ALL
    SELECT league, measure, cut_cost, length, list_append(ways, list_sort([
        {
            'rank': round(way.cost + cut_cost - (total_so_far - way.total) ** 2 / (n_so_far - way.n), 8),
            'n_cuts': way.n_cuts + 1,
            'ends': list_append(way.ends, place),
            'cost': way.cost + cut_cost - (total_so_far - way.total) ** 2 / (n_so_far - way.n),
            'n': n_so_far,
            'total': total_so_far
        } FOR way IN ways
    ])[1])
    FROM search JOIN months USING (league, measure) WHERE place = len(ways)
), placed AS (
    SELECT months.*, (1 + len([e FOR e IN ways[-1].ends IF e < place]))::INT AS segment_no
    FROM search JOIN months USING (league, measure) WHERE len(ways) > length
)
SELECT league, measure, segment_no, min(month) AS first_month, max(month) AS last_month, sum(n)::BIGINT AS matches,
    sum(total) / sum(n) AS mean_value
FROM placed GROUP BY ALL
