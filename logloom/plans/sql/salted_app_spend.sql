-- Rows and win-price total per app id (the salted job must equal this plain grouping).
SELECT appid, count(*) AS events, sum(winprice) AS total_winprice FROM ad_events GROUP BY appid
