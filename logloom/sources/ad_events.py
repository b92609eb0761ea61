"""Ad events and the 88-column detail table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.tables import read_table

# The detail table's columns and types in table order. The raw JSON events carry all of them
# except provincename, cityname and isp, which come from the IP rule that geolocates the event.
DETAIL_SCHEMA = [
    ("ip", "string"),
    ("sessionid", "string"),
    ("advertisersid", "bigint"),
    ("adorderid", "bigint"),
    ("adcreativeid", "bigint"),
    ("adplatformproviderid", "bigint"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "bigint"),
    ("requestmode", "bigint"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "bigint"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "bigint"),
    ("ph", "bigint"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "bigint"),
    ("ispname", "string"),
    ("isp", "string"),
    ("networkmannerid", "bigint"),
    ("networkmannername", "string"),
    ("iseffective", "bigint"),
    ("isbilling", "bigint"),
    ("adspacetype", "bigint"),
    ("adspacetypename", "string"),
    ("devicetype", "bigint"),
    ("processnode", "bigint"),
    ("apptype", "bigint"),
    ("district", "string"),
    ("paymode", "bigint"),
    ("isbid", "bigint"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "bigint"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "bigint"),
    ("bidfloor", "double"),
    ("aw", "bigint"),
    ("ah", "bigint"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "bigint"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "bigint"),
    ("email", "string"),
    ("tel", "string"),
    ("sex", "string"),
    ("age", "string"),
]
DETAIL_COLUMNS = [name for name, _ in DETAIL_SCHEMA]
GEO_COLUMNS = ("provincename", "cityname", "isp")
EVENT_COLUMNS = [c for c in DETAIL_COLUMNS if c not in GEO_COLUMNS]


def read_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad events table of ``base_dir``."""
    return read_table(spark, base_dir, "ad_events")


def read_json_events(spark: SparkSession, path: str | list[str], declared: bool = True) -> DataFrame:
    """Raw JSON-lines events; with ``declared`` the 85 event fields are read with fixed types
    instead of inferring a schema (inference costs a full extra pass over the input)."""
    reader = spark.read
    if declared:
        reader = reader.schema(", ".join(f"`{n}` {t}" for n, t in DETAIL_SCHEMA
                                         if n not in GEO_COLUMNS))
    return reader.json(path)
