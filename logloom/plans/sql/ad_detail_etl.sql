-- Geolocated events with all 88 detail columns present, in table order.
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM ip_rules
), rules AS (
    SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
           f[7] AS province, f[8] AS city, f[10] AS isp
    FROM fields
    WHERE len(f) >= 10 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
), events AS (
    SELECT *,
           CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9]+)*\.*')
                THEN list_reduce(list_transform(string_split(rtrim(ip, '.'), '.'), lambda x: TRY_CAST(x AS BIGINT)),
                                 lambda a, b: (a << 8) | b)
           END AS ip_long
    FROM ad_events
), geo AS (
    SELECT e.*, r.province AS provincename, r.city AS cityname, r.isp
    FROM events e LEFT JOIN rules r ON e.ip_long BETWEEN r.start_ip AND r.end_ip
),
marked AS (
    SELECT *, list_filter([
        CASE WHEN ip IS NULL THEN 'ip' END,
        CASE WHEN sessionid IS NULL THEN 'sessionid' END,
        CASE WHEN advertisersid IS NULL THEN 'advertisersid' END,
        CASE WHEN adorderid IS NULL THEN 'adorderid' END,
        CASE WHEN adcreativeid IS NULL THEN 'adcreativeid' END,
        CASE WHEN adplatformproviderid IS NULL THEN 'adplatformproviderid' END,
        CASE WHEN sdkversion IS NULL THEN 'sdkversion' END,
        CASE WHEN adplatformkey IS NULL THEN 'adplatformkey' END,
        CASE WHEN putinmodeltype IS NULL THEN 'putinmodeltype' END,
        CASE WHEN requestmode IS NULL THEN 'requestmode' END,
        CASE WHEN adprice IS NULL THEN 'adprice' END,
        CASE WHEN adppprice IS NULL THEN 'adppprice' END,
        CASE WHEN requestdate IS NULL THEN 'requestdate' END,
        CASE WHEN appid IS NULL THEN 'appid' END,
        CASE WHEN appname IS NULL THEN 'appname' END,
        CASE WHEN uuid IS NULL THEN 'uuid' END,
        CASE WHEN device IS NULL THEN 'device' END,
        CASE WHEN client IS NULL THEN 'client' END,
        CASE WHEN osversion IS NULL THEN 'osversion' END,
        CASE WHEN density IS NULL THEN 'density' END,
        CASE WHEN pw IS NULL THEN 'pw' END,
        CASE WHEN ph IS NULL THEN 'ph' END,
        CASE WHEN provincename IS NULL THEN 'provincename' END,
        CASE WHEN cityname IS NULL THEN 'cityname' END,
        CASE WHEN ispid IS NULL THEN 'ispid' END,
        CASE WHEN ispname IS NULL THEN 'ispname' END,
        CASE WHEN isp IS NULL THEN 'isp' END,
        CASE WHEN networkmannerid IS NULL THEN 'networkmannerid' END,
        CASE WHEN networkmannername IS NULL THEN 'networkmannername' END,
        CASE WHEN iseffective IS NULL THEN 'iseffective' END,
        CASE WHEN isbilling IS NULL THEN 'isbilling' END,
        CASE WHEN adspacetype IS NULL THEN 'adspacetype' END,
        CASE WHEN adspacetypename IS NULL THEN 'adspacetypename' END,
        CASE WHEN devicetype IS NULL THEN 'devicetype' END,
        CASE WHEN processnode IS NULL THEN 'processnode' END,
        CASE WHEN apptype IS NULL THEN 'apptype' END,
        CASE WHEN district IS NULL THEN 'district' END,
        CASE WHEN paymode IS NULL THEN 'paymode' END,
        CASE WHEN isbid IS NULL THEN 'isbid' END,
        CASE WHEN bidprice IS NULL THEN 'bidprice' END,
        CASE WHEN winprice IS NULL THEN 'winprice' END,
        CASE WHEN iswin IS NULL THEN 'iswin' END,
        CASE WHEN cur IS NULL THEN 'cur' END,
        CASE WHEN rate IS NULL THEN 'rate' END,
        CASE WHEN cnywinprice IS NULL THEN 'cnywinprice' END,
        CASE WHEN imei IS NULL THEN 'imei' END,
        CASE WHEN mac IS NULL THEN 'mac' END,
        CASE WHEN idfa IS NULL THEN 'idfa' END,
        CASE WHEN openudid IS NULL THEN 'openudid' END,
        CASE WHEN androidid IS NULL THEN 'androidid' END,
        CASE WHEN rtbprovince IS NULL THEN 'rtbprovince' END,
        CASE WHEN rtbcity IS NULL THEN 'rtbcity' END,
        CASE WHEN rtbdistrict IS NULL THEN 'rtbdistrict' END,
        CASE WHEN rtbstreet IS NULL THEN 'rtbstreet' END,
        CASE WHEN storeurl IS NULL THEN 'storeurl' END,
        CASE WHEN realip IS NULL THEN 'realip' END,
        CASE WHEN isqualityapp IS NULL THEN 'isqualityapp' END,
        CASE WHEN bidfloor IS NULL THEN 'bidfloor' END,
        CASE WHEN aw IS NULL THEN 'aw' END,
        CASE WHEN ah IS NULL THEN 'ah' END,
        CASE WHEN imeimd5 IS NULL THEN 'imeimd5' END,
        CASE WHEN macmd5 IS NULL THEN 'macmd5' END,
        CASE WHEN idfamd5 IS NULL THEN 'idfamd5' END,
        CASE WHEN openudidmd5 IS NULL THEN 'openudidmd5' END,
        CASE WHEN androididmd5 IS NULL THEN 'androididmd5' END,
        CASE WHEN imeisha1 IS NULL THEN 'imeisha1' END,
        CASE WHEN macsha1 IS NULL THEN 'macsha1' END,
        CASE WHEN idfasha1 IS NULL THEN 'idfasha1' END,
        CASE WHEN openudidsha1 IS NULL THEN 'openudidsha1' END,
        CASE WHEN androididsha1 IS NULL THEN 'androididsha1' END,
        CASE WHEN uuidunknow IS NULL THEN 'uuidunknow' END,
        CASE WHEN userid IS NULL THEN 'userid' END,
        CASE WHEN iptype IS NULL THEN 'iptype' END,
        CASE WHEN initbidprice IS NULL THEN 'initbidprice' END,
        CASE WHEN adpayment IS NULL THEN 'adpayment' END,
        CASE WHEN agentrate IS NULL THEN 'agentrate' END,
        CASE WHEN lomarkrate IS NULL THEN 'lomarkrate' END,
        CASE WHEN adxrate IS NULL THEN 'adxrate' END,
        CASE WHEN title IS NULL THEN 'title' END,
        CASE WHEN keywords IS NULL THEN 'keywords' END,
        CASE WHEN tagid IS NULL THEN 'tagid' END,
        CASE WHEN callbackdate IS NULL THEN 'callbackdate' END,
        CASE WHEN channelid IS NULL THEN 'channelid' END,
        CASE WHEN mediatype IS NULL THEN 'mediatype' END,
        CASE WHEN email IS NULL THEN 'email' END,
        CASE WHEN tel IS NULL THEN 'tel' END,
        CASE WHEN sex IS NULL THEN 'sex' END,
        CASE WHEN age IS NULL THEN 'age' END], lambda x: x IS NOT NULL) AS null_columns
    FROM geo
)
SELECT ip, sessionid, advertisersid, adorderid, adcreativeid, adplatformproviderid, sdkversion, adplatformkey, putinmodeltype, requestmode, adprice, adppprice, requestdate, appid, appname, uuid, device, client, osversion, density, pw, ph, provincename, cityname, ispid, ispname, isp, networkmannerid, networkmannername, iseffective, isbilling, adspacetype, adspacetypename, devicetype, processnode, apptype, district, paymode, isbid, bidprice, winprice, iswin, cur, rate, cnywinprice, imei, mac, idfa, openudid, androidid, rtbprovince, rtbcity, rtbdistrict, rtbstreet, storeurl, realip, isqualityapp, bidfloor, aw, ah, imeimd5, macmd5, idfamd5, openudidmd5, androididmd5, imeisha1, macsha1, idfasha1, openudidsha1, androididsha1, uuidunknow, userid, iptype, initbidprice, adpayment, agentrate, lomarkrate, adxrate, title, keywords, tagid, callbackdate, channelid, mediatype, email, tel, sex, age
FROM marked WHERE len(null_columns) = 0
