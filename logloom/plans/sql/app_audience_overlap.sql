-- For each app, the ten apps with the largest share of users in common.
WITH users AS (
    SELECT DISTINCT appid, userid FROM ad_events WHERE appid IS NOT NULL AND userid <> ''
), sizes AS (
    SELECT appid, count(*) AS size FROM users GROUP BY 1
), pairs AS (
    SELECT a.appid, b.appid AS other_appid, count(*) AS shared_users
    FROM users a JOIN users b ON a.userid = b.userid AND a.appid <> b.appid GROUP BY 1, 2
), scored AS (
    SELECT p.*, shared_users / (s.size + o.size - shared_users)::DOUBLE AS similarity
    FROM pairs p JOIN sizes s ON p.appid = s.appid JOIN sizes o ON p.other_appid = o.appid
)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, other_appid)::INT AS rank,
       other_appid, shared_users, similarity
FROM scored QUALIFY rank <= 10
