"""The typed ad log: 85 flat columns (48 string, 25 int, 12 double)."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the ad log, in file order.
LOG_COLUMNS = (
    "sessionid advertisersid adorderid adcreativeid adplatformproviderid sdkversion adplatformkey "
    "putinmodeltype requestmode adprice adppprice requestdate ip appid appname uuid device client "
    "osversion density pw ph long lat provincename cityname ispid ispname networkmannerid "
    "networkmannername iseffective isbilling adspacetype adspacetypename devicetype processnode "
    "apptype district paymode isbid bidprice winprice iswin cur rate cnywinprice imei mac idfa "
    "openudid androidid rtbprovince rtbcity rtbdistrict rtbstreet storeurl realip isqualityapp "
    "bidfloor aw ah imeimd5 macmd5 idfamd5 openudidmd5 androididmd5 imeisha1 macsha1 idfasha1 "
    "openudidsha1 androididsha1 uuidunknow userid iptype initbidprice adpayment agentrate "
    "lomarkrate adxrate title keywords tagid callbackdate channelid mediatype"
).split()

# The 25 integer columns.
INT_COLUMNS = frozenset(
    "advertisersid adorderid adcreativeid adplatformproviderid putinmodeltype requestmode client "
    "pw ph ispid networkmannerid iseffective isbilling adspacetype devicetype processnode apptype "
    "paymode isbid iswin isqualityapp aw ah iptype mediatype".split()
)

# The 12 double columns.
DOUBLE_COLUMNS = frozenset(
    "adprice adppprice bidprice winprice rate cnywinprice bidfloor initbidprice adpayment "
    "agentrate lomarkrate adxrate".split()
)

N_FIELDS = len(LOG_COLUMNS)


def column_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


LOG_SCHEMA = T.StructType([T.StructField(c, column_type(c), True) for c in LOG_COLUMNS])

# Device ID columns in priority order, with the kind prefix each gets in an ID list.
DEVICE_ID_KINDS = (("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OP"), ("androidid", "AD"))

assert N_FIELDS == 85 and len(INT_COLUMNS) == 25 and len(DOUBLE_COLUMNS) == 12
