-- The target orders that differ between two states of target_candidates, "earlier" and "later".
WITH counts AS (
    SELECT
        order_id,
        count(*) FILTER (e.split IS NULL) AS candidates_added,
        count(*) FILTER (l.split IS NULL) AS candidates_removed,
        count(e.split || l.split) FILTER (e.y IS DISTINCT FROM l.y) AS labels_changed,
        count(e.split || l.split) FILTER (e.order_streak IS DISTINCT FROM l.order_streak)
            AS streaks_changed
    FROM (FROM earlier WHERE product_id IS NOT NULL) e
    FULL JOIN (FROM later WHERE product_id IS NOT NULL) l USING (order_id, product_id)
    GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN e.split IS NULL THEN 'added' WHEN l.split IS NULL THEN 'removed' ELSE 'updated' END
        AS change,
    e.user_id AS old_user_id,
    l.user_id AS new_user_id,
    e.split AS old_split,
    l.split AS new_split,
    coalesce(c.candidates_added, 0) AS candidates_added,
    coalesce(c.candidates_removed, 0) AS candidates_removed,
    coalesce(c.labels_changed, 0) AS labels_changed,
    coalesce(c.streaks_changed, 0) AS streaks_changed
FROM (SELECT DISTINCT order_id, user_id, split FROM earlier) e
FULL JOIN (SELECT DISTINCT order_id, user_id, split FROM later) l USING (order_id)
LEFT JOIN counts c USING (order_id)
WHERE e.user_id IS DISTINCT FROM l.user_id
    OR e.split IS DISTINCT FROM l.split
    OR c.candidates_added + c.candidates_removed + c.labels_changed + c.streaks_changed > 0
