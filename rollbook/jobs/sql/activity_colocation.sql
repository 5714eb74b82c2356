WITH items AS (
    SELECT DISTINCT (year, state, municipality, locality, ageb, block) AS basket, activity
    FROM dated
    WHERE state + municipality + locality + block IS NOT NULL AND ageb || activity IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY activity) AS support FROM items)
SELECT
    a.activity AS activity_a,
    b.activity AS activity_b,
    count(*) AS n_both,
    n_both / a.support AS confidence,
    confidence / (b.support / (SELECT count(DISTINCT basket) FROM items)) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.activity < b.activity
GROUP BY a.activity, b.activity, a.support, b.support
HAVING count(*) >= 5
