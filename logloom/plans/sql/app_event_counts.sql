-- Rows per exact app id (NULL and empty are groups of their own).
SELECT appid, count(*) AS cnt FROM ad_events GROUP BY appid
