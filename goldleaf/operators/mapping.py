"""Declarative source-to-target mappings for the four entities.

A ``ColumnMap`` names a source column, its target name, a transform and the rules the
target must satisfy.  ``apply_mapping`` turns a mapping into one ``select`` of aliased
expressions (a single projection Catalyst can prune and push through), and the same
definitions drive bronze loads, silver cleansing, schema enforcement and the checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions.columns import EMAIL_PATTERN

SOURCE_SYSTEM = "SQL_ONPREM"

BIGINT = T.LongType()
TEXT = T.StringType()
SMALLINT = T.ShortType()
MONEY = T.DecimalType(19, 4)
STAMP = T.TimestampNTZType()
DATE = T.DateType()


@dataclass(frozen=True)
class ColumnMap:
    """One target column: where it comes from, how it is shaped, and its rules.

    ``transform`` is one of ``copy``, ``lower``, ``upper``, ``date`` or ``constant``.
    ``bronze_target`` overrides the target name in bronze (``status`` vs ``status_code``).
    Rules: ``minimum`` / ``maximum`` bounds (``strict_*`` to exclude the bound),
    ``allowed`` codes, ``pattern`` regex, ``not_before`` another target column,
    ``references`` (entity, target key) and ``unique``.
    """

    source: str | None
    target: str
    dtype: T.DataType
    nullable: bool = True
    transform: str = "copy"
    constant: str | None = None
    bronze_target: str | None = None
    unique: bool = False
    minimum: float | None = None
    strict_minimum: bool = False
    maximum: float | None = None
    allowed: tuple[int, ...] | None = None
    pattern: str | None = None
    not_before: str | None = None
    references: tuple[str, str] | None = None

    @property
    def source_type(self) -> T.DataType:
        """The type the source declares: datetimes keep their time of day until silver."""
        return STAMP if self.transform == "date" else self.dtype


@dataclass(frozen=True)
class EntityMapping:
    """Mapping of one source entity: its key, the bronze and silver names, the columns."""

    source_table: str
    bronze_table: str
    silver_table: str
    key: str
    recency: str | None
    columns: tuple[ColumnMap, ...] = field(default_factory=tuple)
    calculated: tuple[tuple[str, str], ...] = ()

    @property
    def source_columns(self) -> list[str]:
        return [c.source for c in self.columns if c.source is not None]

    def declared(self) -> list[tuple[str, str, T.DataType, bool]]:
        """Each source column with its bronze name, declared type and whether it is mandatory."""
        return [(c.source, target_name(c, "bronze"), c.source_type, not c.nullable)
                for c in self.columns if c.source is not None]

    def column_target(self, source: str) -> str:
        for c in self.columns:
            if c.source == source:
                return c.target
        raise KeyError(source)

    def up_to(self, *targets: str) -> "EntityMapping":
        """This mapping less the columns after the last of ``targets``, for jobs that read no others.

        The row that wins a key has the same ``targets``: later columns break ties only between
        rows that agree in all earlier ones.
        """
        last = max(i for i, c in enumerate(self.columns) if c.target in targets)
        return replace(self, columns=tuple(c for i, c in enumerate(self.columns)
                                           if i <= last or c.source in (self.key, self.recency) and c.source))

    def tie_breakers(self) -> list[str]:
        """The source columns other than the key and the recency column, in source order."""
        return [c for c in self.source_columns if c not in (self.key, self.recency)]


def _expression(c: ColumnMap, layer: str) -> Column:
    if c.transform == "constant":
        return F.lit(c.constant).cast(c.dtype)
    source = F.col(c.source)
    if layer == "bronze":
        return source
    if c.transform == "lower":
        return F.lower(source)
    if c.transform == "upper":
        return F.upper(source)
    if c.transform == "date":
        return source.cast("date")
    return source


def target_name(c: ColumnMap, layer: str) -> str:
    return c.bronze_target if layer == "bronze" and c.bronze_target else c.target


def apply_mapping(df: DataFrame, mapping: EntityMapping, layer: str) -> DataFrame:
    """Rename and shape ``df``'s source columns into ``layer``'s target columns.

    Bronze only renames (values, time of day and case are kept); silver also applies
    each column's transform.  Constant lineage columns are added in both.
    """
    return df.select(*[_expression(c, layer).alias(target_name(c, layer)) for c in mapping.columns])


CUSTOMER = EntityMapping(
    source_table="raw_customer",
    bronze_table="customer",
    silver_table="customer",
    key="CustomerID",
    recency="ModifiedDate",
    columns=(
        ColumnMap("CustomerID", "customer_id", BIGINT, nullable=False, unique=True),
        ColumnMap("FirstName", "first_name", TEXT, nullable=False),
        ColumnMap("LastName", "last_name", TEXT, nullable=False),
        ColumnMap(
            "EmailAddress",
            "email_address",
            TEXT,
            transform="lower",
            pattern=EMAIL_PATTERN,
        ),
        ColumnMap("Phone", "phone", TEXT),
        ColumnMap("CompanyName", "company_name", TEXT),
        ColumnMap("ModifiedDate", "modified_date", STAMP, nullable=False),
        ColumnMap(None, "source_system", TEXT, nullable=False, transform="constant",
                  constant=SOURCE_SYSTEM),
    ),
)

PRODUCT = EntityMapping(
    source_table="raw_product",
    bronze_table="product",
    silver_table="product",
    key="ProductID",
    recency="ModifiedDate",
    columns=(
        ColumnMap("ProductID", "product_id", BIGINT, nullable=False, unique=True),
        ColumnMap("Name", "product_name", TEXT, nullable=False),
        ColumnMap("ProductNumber", "product_number", TEXT, nullable=False, transform="upper"),
        ColumnMap("Color", "color", TEXT),
        ColumnMap("StandardCost", "standard_cost", MONEY, nullable=False, minimum=0),
        ColumnMap("ListPrice", "list_price", MONEY, nullable=False, minimum=0,
                  strict_minimum=True),
        ColumnMap("Size", "size", TEXT),
        ColumnMap("Weight", "weight", T.DecimalType(8, 2), minimum=0, strict_minimum=True),
        ColumnMap("ProductCategoryID", "product_category_id", BIGINT,
                  references=("category", "ProductCategoryID")),
        ColumnMap("ModifiedDate", "modified_date", STAMP, nullable=False),
    ),
)

ORDER_HEADER = EntityMapping(
    source_table="raw_order_header",
    bronze_table="sales_order_header",
    silver_table="sales_order",
    key="SalesOrderID",
    recency="OrderDate",
    columns=(
        ColumnMap("SalesOrderID", "sales_order_id", BIGINT, nullable=False, unique=True),
        ColumnMap("OrderDate", "order_date", DATE, nullable=False, transform="date"),
        ColumnMap("DueDate", "due_date", DATE, nullable=False, transform="date",
                  not_before="order_date"),
        ColumnMap("ShipDate", "ship_date", DATE, transform="date", not_before="order_date"),
        ColumnMap("Status", "status_code", SMALLINT, nullable=False, bronze_target="status",
                  allowed=(1, 2, 3, 4, 5, 6)),
        ColumnMap("CustomerID", "customer_id", BIGINT, nullable=False,
                  references=("customer", "CustomerID")),
        ColumnMap("SubTotal", "sub_total", MONEY, nullable=False, minimum=0),
        ColumnMap("TaxAmt", "tax_amount", MONEY, nullable=False, minimum=0),
        ColumnMap("Freight", "freight", MONEY, nullable=False, minimum=0),
        ColumnMap("TotalDue", "total_due", MONEY, nullable=False),
    ),
    calculated=(("total_due", "sub_total + tax_amount + freight"),),
)

ORDER_DETAIL = EntityMapping(
    source_table="raw_order_detail",
    bronze_table="sales_order_detail",
    silver_table="sales_order_detail",
    key="SalesOrderDetailID",
    recency=None,
    columns=(
        ColumnMap("SalesOrderID", "sales_order_id", BIGINT, nullable=False,
                  references=("order_header", "SalesOrderID")),
        ColumnMap("SalesOrderDetailID", "sales_order_detail_id", BIGINT, nullable=False,
                  unique=True),
        ColumnMap("OrderQty", "order_qty", SMALLINT, nullable=False, minimum=0,
                  strict_minimum=True),
        ColumnMap("ProductID", "product_id", BIGINT, nullable=False,
                  references=("product", "ProductID")),
        ColumnMap("UnitPrice", "unit_price", MONEY, nullable=False, minimum=0,
                  strict_minimum=True),
        ColumnMap("UnitPriceDiscount", "unit_price_discount", MONEY, nullable=False,
                  minimum=0, maximum=1),
        ColumnMap("LineTotal", "line_total", MONEY, nullable=False),
    ),
    # Exact: quantity times price fits decimal(25,4) and the discount factor decimal(12,4),
    # so the product is decimal(38,8) and is rounded only once.
    calculated=(("line_total", "cast(order_qty as decimal(5,0)) * unit_price"
                               " * cast(1 - unit_price_discount as decimal(12,4))"),),
)

ENTITIES = {"customer": CUSTOMER, "product": PRODUCT, "order_header": ORDER_HEADER,
            "order_detail": ORDER_DETAIL}
