WITH pairs AS (
    SELECT snapshot_at AS later, LAG(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier
    FROM (SELECT DISTINCT snapshot_at FROM user_snapshots)
),
n AS (SELECT s.*, p.later AS pair FROM user_snapshots s JOIN pairs p ON s.snapshot_at = p.later),
o AS (SELECT s.*, p.later AS pair FROM user_snapshots s JOIN pairs p ON s.snapshot_at = p.earlier),
both_sides AS (
    SELECT coalesce(n.user_id, o.user_id) AS user_id, coalesce(n.pair, o.pair) AS changed_at,
           CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete'
                WHEN (n.first_name, n.last_name, n.date_of_birth, n.sex, n.height, n.weight, n.blood_type,
                      n.race, n.origin_country_code, n.origin_country_name, n.address,
                      n.address_country_code, n.address_country_name, n.last_update)
                     IS DISTINCT FROM
                     (o.first_name, o.last_name, o.date_of_birth, o.sex, o.height, o.weight, o.blood_type,
                      o.race, o.origin_country_code, o.origin_country_name, o.address,
                      o.address_country_code, o.address_country_name, o.last_update) THEN 'update' END AS op,
           n.first_name, n.last_name, n.date_of_birth, n.sex, n.height, n.weight, n.blood_type, n.race,
           n.origin_country_code, n.origin_country_name, n.address, n.address_country_code,
           n.address_country_name, n.last_update
    FROM n FULL OUTER JOIN o ON n.user_id = o.user_id AND n.pair = o.pair
)
SELECT * FROM both_sides WHERE op IS NOT NULL
