"""The report library: sales, customers, products and stock, staff, and revenue over time.

Every report reads the star (and, for stock, the inventory extract). Conventions shared by
all of them:

* amounts are exact decimal sums of ``total_sales_amount``; quantities sum ``quantity_sold``;
  order counts count joined fact rows;
* grouping is on exact values: namesakes merge, case and blanks matter, NULL is its own group;
* ``Rep`` reports join the employee dimension on SalesRepID and keep the job title
  'Sales Representative' byte for byte, so the Unknown member (key 0) counts and an employee
  with two open departments counts twice;
* top-k reports break ties at the cut by their output grouping columns, lowest first, NULL first.

The fact is the only table that grows without bound, so most reports first sum the fact per
the dimension keys they join on (a partial aggregation that shrinks it to at most one row per
key combination), then join the dimensions, then group by the reported attributes; where key
combinations hardly repeat, the fact is joined as it is. Joins that
fan out, like a product to its stock locations, repeat the per-key sums exactly as repeating
the fact rows would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions import date_key_parts, ratio_six_places
from velostar.plans.star import Star

REP_TITLE = "Sales Representative"


def _fact_by(star: Star, keys: Sequence[str]) -> DataFrame:
    """Fact sums per key combination: _amt, _qty, _n (fact rows)."""
    return star.fact_sales.groupBy(*keys).agg(
        F.sum("total_sales_amount").alias("_amt"),
        F.sum("quantity_sold").alias("_qty"),
        F.count(F.lit(1)).alias("_n"),
    )


def _fact_rows(star: Star, keys: Sequence[str]) -> DataFrame:
    """Single fact rows in the form of :func:`_fact_by`, for key combinations that hardly repeat:
    summing them first would shuffle nearly the whole fact for nothing."""
    return star.fact_sales.select(
        *keys, F.col("total_sales_amount").alias("_amt"), F.col("quantity_sold").alias("_qty"), F.lit(1).alias("_n")
    )


def _totals() -> tuple[Column, Column, Column]:
    """Final sums over pre-aggregated rows: amount decimal(20,2), quantity, fact rows."""
    return (
        F.sum("_amt").cast("decimal(20,2)"),
        F.sum("_qty").cast("long"),
        F.sum("_n").cast("long"),
    )


def _products(star: Star) -> DataFrame:
    return star.dim_product.select("product_key", "product_name", "product_category", "price")


def _customers(star: Star) -> DataFrame:
    return star.dim_customer.select("customer_key", "customer_name", "city", "state", "country")


def _reps(star: Star) -> DataFrame:
    """Employee rows with the representative title, keyed for the join on SalesRepID."""
    return star.dim_employee.where(F.col("job_title") == F.lit(REP_TITLE)).select(
        F.col("employee_key").alias("SalesRepID"), "employee_name", "job_title"
    )


def _employees(star: Star) -> DataFrame:
    return star.dim_employee.select(
        F.col("employee_key").alias("SalesRepID"), "employee_name", "job_title", "department"
    )


def _calendar(star: Star) -> DataFrame:
    return star.dim_date.select(F.col("date_key").alias("order_date_key"), "year", "month", "quarter")


def _stock(inventory: DataFrame) -> DataFrame:
    return inventory.select(F.col("product_id").alias("product_key"), "location_id", "quantity")


def _ties(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# --- Sales -----------------------------------------------------------------------------------


def sales_by_product_city_rep(star: Star) -> DataFrame:
    """Sales per product name, customer city and representative (Region is the city)."""
    amt, qty, n = _totals()
    return (
        _fact_rows(star, ["product_key", "customer_key", "SalesRepID", "SalesRepName"])
        .join(_products(star), "product_key")
        .join(_customers(star), "customer_key")
        .join(_reps(star).select("SalesRepID"), "SalesRepID")
        .groupBy("product_name", "city", "SalesRepName", "SalesRepID")
        .agg(amt.alias("Total_Sales_Amount"), qty.alias("Total_Quantity_Sold"), n.alias("Total_Orders"))
        .select(
            F.col("product_name").alias("Product"),
            F.col("city").alias("Region"),
            F.col("SalesRepName").alias("Sales_Representative"),
            "SalesRepID",
            "Total_Sales_Amount",
            "Total_Quantity_Sold",
            "Total_Orders",
        )
        .orderBy(
            F.col("Total_Sales_Amount").desc(),
            F.col("Total_Quantity_Sold").desc(),
            *_ties("Product", "Region", "Sales_Representative", "SalesRepID"),
        )
    )


def _by_product_name(star: Star) -> DataFrame:
    amt, qty, n = _totals()
    return (
        _fact_by(star, ["product_key"])
        .join(_products(star), "product_key")
        .groupBy("product_name")
        .agg(amt.alias("amt"), qty.alias("qty"), n.alias("n"))
    )


def top_selling_products(star: Star) -> DataFrame:
    """Every product name with a sale, by revenue; no limit."""
    return (
        _by_product_name(star)
        .select(
            F.col("product_name").alias("Product"),
            F.col("amt").alias("Total_Sales_Amount"),
            F.col("qty").alias("Total_Quantity_Sold"),
        )
        .orderBy(F.col("Total_Sales_Amount").desc(), *_ties("Product"))
    )


def daily_sales(star: Star) -> DataFrame:
    """Daily totals read from the fact's date key, without the calendar: every fact row counts."""
    amt, qty, _ = _totals()
    year, month, day = date_key_parts("order_date_key")
    return (
        _fact_by(star, ["order_date_key"])
        .groupBy("order_date_key")
        .agg(amt.alias("Total_Sales_Amount"), qty.alias("Total_Quantity_Sold"))
        .select(
            year.alias("Year"),
            month.alias("Month"),
            day.alias("Day"),
            "Total_Sales_Amount",
            "Total_Quantity_Sold",
        )
        .orderBy(F.col("Year").asc(), F.col("Month").asc(), F.col("Day").desc())
    )


def sales_by_city(star: Star) -> DataFrame:
    """Sales per customer city name (Region); equal city names in different states merge."""
    amt, qty, _ = _totals()
    return (
        _fact_by(star, ["customer_key"])
        .join(_customers(star), "customer_key")
        .groupBy("city")
        .agg(amt.alias("Total_Sales_Amount"), qty.alias("Total_Quantity_Sold"))
        .select(F.col("city").alias("Region"), "Total_Sales_Amount", "Total_Quantity_Sold")
        .orderBy(F.col("Total_Sales_Amount").desc(), *_ties("Region"))
    )


# --- Customers -------------------------------------------------------------------------------


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The k highest-spending customers, by name and location."""
    amt, _, n = _totals()
    return (
        _fact_by(star, ["customer_key"])
        .join(_customers(star), "customer_key")
        .groupBy("customer_name", "city", "state", "country")
        .agg(amt.alias("Total_Spent"), n.alias("Total_Orders"))
        .select(
            F.col("customer_name").alias("Customer_Name"),
            F.col("city").alias("City"),
            F.col("state").alias("State"),
            F.col("country").alias("Country"),
            "Total_Spent",
            "Total_Orders",
        )
        .orderBy(F.col("Total_Spent").desc(), *_ties("Customer_Name", "City", "State", "Country"))
        .limit(k)
    )


def purchase_patterns(star: Star, k: int = 10) -> DataFrame:
    """The k most bought product names by quantity, then revenue."""
    return (
        _by_product_name(star)
        .select(
            F.col("product_name").alias("Product"),
            F.col("n").alias("Purchase_Count"),
            F.col("qty").alias("Total_Quantity_Sold"),
            F.col("amt").alias("Total_Revenue"),
        )
        .orderBy(F.col("Total_Quantity_Sold").desc(), F.col("Total_Revenue").desc(), *_ties("Product"))
        .limit(k)
    )


def _by_location(star: Star, distinct_customers=F.count_distinct) -> DataFrame:
    amt, qty, n = _totals()
    return (
        _fact_by(star, ["customer_key"])
        .join(_customers(star), "customer_key")
        .groupBy("city", "state", "country")
        .agg(
            amt.alias("amt"),
            n.alias("n"),
            distinct_customers(F.col("customer_key")).cast("long").alias("buyers"),
        )
    )


def orders_by_location(star: Star) -> DataFrame:
    """Fact rows and revenue per customer city, state and country."""
    return (
        _by_location(star)
        .select(
            F.col("city").alias("City"),
            F.col("state").alias("State"),
            F.col("country").alias("Country"),
            F.col("n").alias("TotalOrders"),
            F.col("amt").alias("TotalSales"),
        )
        .orderBy(F.col("TotalSales").desc(), *_ties("City", "State", "Country"))
    )


def _customers_by_location(star: Star, distinct_customers) -> DataFrame:
    return (
        _by_location(star, distinct_customers)
        .select(
            F.col("city").alias("City"),
            F.col("state").alias("State"),
            F.col("country").alias("Country"),
            F.col("buyers").alias("NumberOfCustomers"),
            F.col("amt").alias("TotalSales"),
            ratio_six_places("amt", "n").alias("AvgSalesPerCustomer"),
        )
        .orderBy(F.col("TotalSales").desc(), *_ties("City", "State", "Country"))
    )


def customers_by_location(star: Star) -> DataFrame:
    """Distinct buyers, spend and spend per fact row, per customer location."""
    return _customers_by_location(star, F.count_distinct)


def approx_customers_by_location(star: Star, rsd: float = 0.02) -> DataFrame:
    """As customers_by_location, but buyers are counted with a HyperLogLog++ sketch
    (relative standard deviation ``rsd``); spend and averages stay exact."""
    return _customers_by_location(star, lambda c: F.approx_count_distinct(c, rsd))


# --- Products and inventory ------------------------------------------------------------------


def inventory_levels(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock per location of each product in the product dimension."""
    return (
        _stock(inventory)
        .join(products.select("product_key", "product_name"), "product_key")
        .select(
            F.col("product_name").alias("Product"),
            F.col("location_id").alias("Location"),
            F.col("quantity").alias("CurrentStock"),
        )
        .orderBy(F.col("CurrentStock").asc(), *_ties("Product", "Location"))
    )


def high_turnover_products(star: Star) -> DataFrame:
    """Every product name with a sale, by units sold."""
    return (
        _by_product_name(star)
        .select(
            F.col("product_name").alias("Product"),
            F.col("qty").alias("TotalQuantitySold"),
            F.col("amt").alias("TotalSales"),
        )
        .orderBy(F.col("TotalQuantitySold").desc(), *_ties("Product"))
    )


def category_performance(star: Star) -> DataFrame:
    """Sales per product category."""
    amt, qty, _ = _totals()
    return (
        _fact_by(star, ["product_key"])
        .join(_products(star), "product_key")
        .groupBy("product_category")
        .agg(qty.alias("TotalQuantitySold"), amt.alias("TotalSales"))
        .select(F.col("product_category").alias("Category"), "TotalQuantitySold", "TotalSales")
        .orderBy(F.col("TotalSales").desc(), *_ties("Category"))
    )


def pricing_impact(star: Star) -> DataFrame:
    """Latest list price beside all-time sales, per product name and price."""
    amt, qty, _ = _totals()
    return (
        _fact_by(star, ["product_key"])
        .join(_products(star), "product_key")
        .groupBy("product_name", "price")
        .agg(qty.alias("TotalQuantitySold"), amt.alias("TotalSales"))
        .select(
            F.col("product_name").alias("Product"),
            F.col("price").alias("ProductPrice"),
            "TotalQuantitySold",
            "TotalSales",
        )
        .orderBy(F.col("TotalQuantitySold").desc(), *_ties("Product", "ProductPrice"))
    )


def country_stock_and_sales(star: Star, inventory: DataFrame) -> DataFrame:
    """Sales per buyer country (Region), product name and stock level.

    Stock joins on the product alone, so each of a product's locations repeats its sales, and
    locations with equal stock fall into one group with the sums multiplied. These rows must
    not be added up.
    """
    amt, qty, _ = _totals()
    per_country = (
        _fact_rows(star, ["product_key", "customer_key"])
        .join(_customers(star).select("customer_key", "country"), "customer_key")
        .groupBy("product_key", "country")
        .agg(F.sum("_amt").alias("_amt"), F.sum("_qty").alias("_qty"))
    )
    return (
        per_country.join(_products(star).select("product_key", "product_name"), "product_key")
        .join(_stock(inventory), "product_key")
        .groupBy("country", "product_name", "quantity")
        .agg(qty.alias("TotalQuantitySold"), amt.alias("TotalSales"))
        .select(
            F.col("country").alias("Region"),
            F.col("product_name").alias("Product"),
            F.col("quantity").alias("StockAvailable"),
            "TotalQuantitySold",
            "TotalSales",
        )
        .orderBy(F.col("Region").asc(), F.col("TotalSales").desc(), *_ties("Product", "StockAvailable"))
    )


def _by_product_and_stock(star: Star, inventory: DataFrame, attrs: Sequence[str]) -> DataFrame:
    amt, qty, _ = _totals()
    return (
        _fact_by(star, ["product_key"])
        .join(_products(star), "product_key")
        .join(_stock(inventory), "product_key")
        .groupBy(*attrs, "quantity")
        .agg(qty.alias("TotalQuantitySold"), amt.alias("TotalSales"))
    )


def low_stock_best_sellers(star: Star, inventory: DataFrame, sold_over: int = 300, max_stock: int = 10) -> DataFrame:
    """Product names selling more than ``sold_over`` units with a location holding at most
    ``max_stock``. Sums repeat per location as in country_stock_and_sales."""
    return (
        _by_product_and_stock(star, inventory, ["product_name"])
        .where((F.col("TotalQuantitySold") > sold_over) & (F.col("quantity") <= max_stock))
        .select(
            F.col("product_name").alias("Product"),
            "TotalQuantitySold",
            "TotalSales",
            F.col("quantity").alias("CurrentStock"),
        )
        .orderBy(F.col("TotalSales").desc(), *_ties("Product", "CurrentStock"))
    )


def stock_and_pricing(star: Star, inventory: DataFrame) -> DataFrame:
    """Price, stock level and sales together. Sums repeat per location as in
    country_stock_and_sales."""
    return (
        _by_product_and_stock(star, inventory, ["product_name", "price"])
        .select(
            F.col("product_name").alias("Product"),
            F.col("price").alias("ProductPrice"),
            F.col("quantity").alias("CurrentStock"),
            "TotalQuantitySold",
            "TotalSales",
        )
        .orderBy(F.col("TotalSales").desc(), F.col("CurrentStock").asc(), *_ties("Product", "ProductPrice"))
    )


# --- Employees -------------------------------------------------------------------------------


def _rep_sales(star: Star, keys: Sequence[str] = ()) -> DataFrame:
    return _fact_by(star, ["SalesRepID", *keys]).join(_reps(star), "SalesRepID")


def rep_performance(star: Star) -> DataFrame:
    """Scorecard per representative name and title."""
    amt, qty, n = _totals()
    return (
        _rep_sales(star)
        .groupBy("employee_name", "job_title")
        .agg(amt.alias("amt"), qty.alias("qty"), n.alias("n"))
        .select(
            F.col("employee_name").alias("Sales_Representative"),
            F.col("job_title").alias("JobTitle"),
            F.col("amt").alias("Total_Sales_Amount"),
            F.col("qty").alias("Total_Quantity_Sold"),
            ratio_six_places("amt", "n").alias("Average_Sales_Per_Transaction"),
            F.col("n").alias("Total_Orders"),
        )
        .orderBy(F.col("Total_Sales_Amount").desc(), *_ties("Sales_Representative", "JobTitle"))
    )


def _by_rep_name(star: Star) -> DataFrame:
    amt, qty, n = _totals()
    return (
        _rep_sales(star)
        .groupBy("employee_name")
        .agg(amt.alias("Total_Sales_Amount"), qty.alias("Total_Quantity_Sold"), n.alias("Total_Orders"))
        .withColumnRenamed("employee_name", "Sales_Representative")
    )


def top_reps(star: Star, k: int = 5) -> DataFrame:
    """The k representatives with the most revenue."""
    return (
        _by_rep_name(star)
        .select("Sales_Representative", "Total_Sales_Amount", "Total_Quantity_Sold", "Total_Orders")
        .orderBy(F.col("Total_Sales_Amount").desc(), *_ties("Sales_Representative"))
        .limit(k)
    )


def bottom_reps(star: Star, k: int = 4) -> DataFrame:
    """The k representatives with the least revenue among those with sales."""
    return (
        _by_rep_name(star)
        .select("Sales_Representative", "Total_Sales_Amount", "Total_Orders")
        .orderBy(F.col("Total_Sales_Amount").asc(), *_ties("Sales_Representative"))
        .limit(k)
    )


def department_sales(star: Star) -> DataFrame:
    """Sales per department of the attributed employee, with no job-title filter."""
    amt, qty, n = _totals()
    return (
        _fact_by(star, ["SalesRepID"])
        .join(_employees(star), "SalesRepID")
        .groupBy("department")
        .agg(amt.alias("amt"), qty.alias("qty"), n.alias("n"))
        .select(
            F.col("department").alias("Department"),
            F.col("amt").alias("Total_Sales_Amount"),
            F.col("qty").alias("Total_Quantity_Sold"),
            F.col("n").alias("Total_Orders"),
            ratio_six_places("amt", "n").alias("Average_Sales_Per_Transaction"),
        )
        .orderBy(F.col("Total_Sales_Amount").desc(), *_ties("Department"))
    )


def rep_productivity(star: Star) -> DataFrame:
    """One row: number of distinct representatives, revenue per rep and units per rep
    (integer division). With no rep sales: 0, NULL, NULL."""
    return (
        _rep_sales(star)
        .agg(
            F.count_distinct("SalesRepID").cast("long").alias("reps"),
            F.sum("_amt").cast("decimal(20,2)").alias("amt"),
            F.sum("_qty").cast("long").alias("qty"),
        )
        .select(
            F.col("reps").alias("Total_Sales_Representatives"),
            ratio_six_places("amt", "reps").alias("Average_Sales_Per_Employee"),
            F.when(F.col("reps") > 0, F.expr("qty div reps")).cast("long").alias("Average_Quantity_Sold_Per_Employee"),
        )
    )


def rep_sales_by_country(star: Star) -> DataFrame:
    """Sales per buyer country (Region) and representative."""
    amt, qty, _ = _totals()
    return (
        _rep_sales(star, ["customer_key"])
        .join(_customers(star).select("customer_key", "country"), "customer_key")
        .groupBy("country", "employee_name")
        .agg(amt.alias("Total_Sales_Amount"), qty.alias("Total_Quantity_Sold"))
        .select(
            F.col("country").alias("Region"),
            F.col("employee_name").alias("Sales_Representative"),
            "Total_Sales_Amount",
            "Total_Quantity_Sold",
        )
        .orderBy(F.col("Total_Sales_Amount").desc(), *_ties("Region", "Sales_Representative"))
    )


def rep_monthly_trend(star: Star) -> DataFrame:
    """Monthly series per representative; months without sales do not appear."""
    amt, qty, _ = _totals()
    return (
        _rep_sales(star, ["order_date_key"])
        .join(F.broadcast(_calendar(star)), "order_date_key")
        .groupBy("employee_name", "year", "month")
        .agg(amt.alias("Total_Sales_Amount"), qty.alias("Total_Quantity_Sold"))
        .select(
            F.col("employee_name").alias("Sales_Representative"),
            F.col("year").alias("Year"),
            F.col("month").alias("Month"),
            "Total_Sales_Amount",
            "Total_Quantity_Sold",
        )
        .orderBy(
            F.col("Sales_Representative").asc_nulls_first(), F.col("Year").asc(), F.col("Month").desc()
        )
    )


# --- Revenue over time -----------------------------------------------------------------------
#
# The calendar is broadcast: its row count is fixed by its bounds (one row per day), not by
# the data.


def _by_calendar(star: Star, keys: Sequence[str]) -> DataFrame:
    amt, qty, n = _totals()
    return (
        _fact_by(star, ["order_date_key"])
        .join(F.broadcast(_calendar(star)), "order_date_key")
        .groupBy(*keys)
        .agg(amt.alias("amt"), qty.alias("qty"), n.alias("n"))
    )


def yearly_revenue(star: Star) -> DataFrame:
    """Revenue per calendar year."""
    return (
        _by_calendar(star, ["year"])
        .select(F.col("year").alias("Year"), F.col("amt").alias("Total_Revenue"))
        .orderBy("Year")
    )


def quarterly_revenue(star: Star) -> DataFrame:
    """Revenue and quantity per calendar quarter."""
    return (
        _by_calendar(star, ["year", "quarter"])
        .select(
            F.col("year").alias("Year"),
            F.col("quarter").alias("Quarter"),
            F.col("amt").alias("Total_Revenue"),
            F.col("qty").alias("Total_Quantity_Sold"),
        )
        .orderBy("Year", "Quarter")
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue per calendar month; months without sales do not appear."""
    return (
        _by_calendar(star, ["year", "month"])
        .select(F.col("year").alias("Year"), F.col("month").alias("Month"), F.col("amt").alias("Total_Revenue"))
        .orderBy("Year", "Month")
    )


def peak_months(star: Star, k: int = 5) -> DataFrame:
    """The k months with the highest revenue, labelled like 3/2024."""
    return (
        _by_calendar(star, ["year", "month"])
        .select(
            F.concat_ws("/", F.col("month").cast("string"), F.col("year").cast("string")).alias("Month_Year"),
            F.col("amt").alias("Total_Revenue"),
        )
        .orderBy(F.col("Total_Revenue").desc(), *_ties("Month_Year"))
        .limit(k)
    )


def revenue_history(star: Star) -> DataFrame:
    """The monthly revenue series a forecast is made from: the rows of monthly_revenue."""
    return monthly_revenue(star)
