"""Small marketplace tables built by the tests, with odd rows. All ids and values are made up."""

import datetime as dt

from pricelake import schemas

T = dt.datetime


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_HEADERS)


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_CATALOG)


def reviews(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_REVIEWS)


def order(oid, approved, delivered):
    return (oid, "c1", "delivered", T(2023, 1, 1), approved, None, delivered, T(2023, 2, 1))


def line(oid, item, pid, price=10.0, freight=1.0):
    return (oid, item, pid, "s1", T(2023, 1, 5), price, freight)


def product(pid, category="cat"):
    return (pid, category, 10, 100, 1, 500.0, 10.0, 10.0, 10.0)


def review(rid, oid, score="5"):
    return (rid, oid, score, None, "ok", T(2023, 1, 20), T(2023, 1, 21))
