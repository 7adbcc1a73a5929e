"""The typed ad-log schema.

The log has 85 flat columns in a fixed order: field *i* of a raw line becomes column *i*.
48 are strings, 25 are 32-bit integers and 12 are doubles.  Names and order must stay
exactly as below, because raw lines are positional and stored Parquet logs use them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log columns, in raw-line field order, as "name type".
LOG_SCHEMA_DDL = """
sessionid string, advertisersid int, adorderid int, adcreativeid int,
adplatformproviderid int, sdkversion string, adplatformkey string, putinmodeltype int,
requestmode int, adprice double, adppprice double, requestdate string,
ip string, appid string, appname string, uuid string,
device string, client int, osversion string, density string,
pw int, ph int, long string, lat string,
provincename string, cityname string, ispid int, ispname string,
networkmannerid int, networkmannername string, iseffective int, isbilling int,
adspacetype int, adspacetypename string, devicetype int, processnode int,
apptype int, district string, paymode int, isbid int,
bidprice double, winprice double, iswin int, cur string,
rate double, cnywinprice double, imei string, mac string,
idfa string, openudid string, androidid string, rtbprovince string,
rtbcity string, rtbdistrict string, rtbstreet string, storeurl string,
realip string, isqualityapp int, bidfloor double, aw int,
ah int, imeimd5 string, macmd5 string, idfamd5 string,
openudidmd5 string, androididmd5 string, imeisha1 string, macsha1 string,
idfasha1 string, openudidsha1 string, androididsha1 string, uuidunknow string,
userid string, iptype int, initbidprice double, adpayment double,
agentrate double, lomarkrate double, adxrate double, title string,
keywords string, tagid string, callbackdate string, channelid string,
mediatype int
"""

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def _parse_fields(ddl: str) -> list[tuple[str, str]]:
    fields = []
    for item in ddl.replace("\n", " ").split(","):
        name, kind = item.split()
        fields.append((name, kind))
    return fields


LOG_FIELDS: list[tuple[str, str]] = _parse_fields(LOG_SCHEMA_DDL)
LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[k], True) for n, k in LOG_FIELDS])
NUMERIC_FIELDS: list[tuple[str, str]] = [(n, k) for n, k in LOG_FIELDS if k != "string"]

assert len(LOG_FIELDS) == 85
