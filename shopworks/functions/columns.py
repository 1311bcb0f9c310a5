"""Column expressions: classification, flags, dates, names and keys.

Everything here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(value: ColumnLike, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """Band a value: below ``thresholds[i]`` gives ``labels[i]``; the rest the last label.

    A NULL value fails every comparison and so takes the last label.
    """
    if len(labels) != len(thresholds) + 1:
        raise ValueError("need exactly one more label than thresholds")
    v = col(value)
    expr = None
    for limit, label in zip(thresholds, labels):
        expr = F.when(v < F.lit(limit), label) if expr is None else expr.when(v < F.lit(limit), label)
    return F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])


def classify_revenue(value: ColumnLike, low: float = 100, high: float = 500) -> Column:
    """'low' below ``low``, 'medium' below ``high``, else 'high' (NULL too)."""
    return classify(value, [low, high], ["low", "medium", "high"])


def status_flags(df: DataFrame, column: str, values: Sequence[str], suffix: str = "") -> DataFrame:
    """One boolean ``is_<value><suffix>`` per value: exact match, false on NULL."""
    return df.withColumns({
        f"is_{v.replace(' ', '_')}{suffix}": F.col(column).eqNullSafe(F.lit(v)) for v in values})


def to_day(text: ColumnLike) -> Column:
    """Date part of an ISO text date or timestamp; NULL when unreadable."""
    return F.to_date(F.try_to_timestamp(F.substring(col(text), 1, 10), F.lit("yyyy-MM-dd")))


def to_ts(text: ColumnLike) -> Column:
    """Timestamp of an ISO text 'YYYY-MM-DD[ HH:MM:SS]' read as UTC; NULL when unreadable."""
    c = col(text)
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed calendar days from the date of ``start`` to the date of ``end`` (bigint)."""
    return F.datediff(to_day(end), to_day(start)).cast("bigint")


def full_name(first: ColumnLike = "first_name", last: ColumnLike = "last_name") -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def email_domain(email: ColumnLike = "email") -> Column:
    """Text after the first '@' up to any next '@'; empty without '@'; NULL for NULL."""
    return F.split_part(col(email), F.lit("@"), F.lit(2))


def email_provider(email: ColumnLike = "email") -> Column:
    """Provider label of an address, tested on the domain by case-sensitive substring.

    NULL email stays NULL; empty or '@'-less email is 'Unknown'; then Gmail,
    Yahoo, Microsoft (hotmail or outlook) in that order, else 'Other'.
    """
    e = col(email)
    domain = F.split_part(e, F.lit("@"), F.lit(2))
    return (F.when(e.isNull(), F.lit(None).cast("string"))
            .when((e == "") | ~e.contains("@"), "Unknown")
            .when(domain.contains("gmail"), "Gmail")
            .when(domain.contains("yahoo"), "Yahoo")
            .when(domain.contains("hotmail") | domain.contains("outlook"), "Microsoft")
            .otherwise("Other"))


def title_case(text: ColumnLike) -> Column:
    """Each space-separated word: first character upper case, the rest lower case.

    Unlike ``initcap`` this keeps runs of spaces and does not treat other
    characters as word breaks.
    """
    words = F.split(col(text), " ", -1)

    def cased_word(w: Column) -> Column:
        # one letter can have two capitals (ß: SS), of which only the first stays
        first = F.upper(F.substring(w, 1, 1))
        return F.concat(F.substring(first, 1, 1), F.lower(F.concat(F.substring(first, 2, 9),
                                                                   F.substring(w, 2, 1 << 30))))
    cased = F.transform(words, cased_word)
    return F.when(col(text).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, " "))


def round_half_up(value: ColumnLike, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals (as ``round(x*10^d)/10^d``)."""
    scale = 10 ** digits
    return F.round(col(value).cast("double") * scale) / scale


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def mean(value: ColumnLike) -> Column:
    """Mean of non-NULL values as a double: exact sum divided by count.

    Summing first keeps decimal sums exact and independent of row order.
    """
    v = col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def money_sum(value: ColumnLike) -> Column:
    """Exact sum of a money column as decimal(38,2); NULL only if all values are NULL."""
    return F.sum(col(value)).cast("decimal(38,2)")


def surrogate_key(columns: Sequence[ColumnLike]) -> Column:
    """MD5 of the parts joined by '|': '~' for NULL, else '<length>:<text>'.

    The length prefix keeps ('1', '23') and ('12', '3') apart, and the NULL
    marker keeps NULL apart from every value.
    """
    parts = []
    for c in columns:
        text = col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("~"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.md5(F.concat_ws("|", *parts))


def period_label(date: ColumnLike, period: str = "month") -> Column:
    """Text label of a date at a grain: day, week, month, quarter or year.

    week is 'YYYY-Www' with Monday-started weeks counted from 00 (days before
    the year's first Monday are week 00); quarter is 'Qn-YYYY'. Any other
    grain is rejected before anything runs.
    """
    d = col(date)
    if period == "day":
        return F.date_format(d, "yyyy-MM-dd")
    if period == "week":
        # weekday(): Monday 0 .. Sunday 6
        week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
        return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))
    if period == "month":
        return F.date_format(d, "yyyy-MM")
    if period == "quarter":
        return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string"))
    if period == "year":
        return F.year(d).cast("string")
    raise ValueError(f"unknown period {period!r}: use day, week, month, quarter or year")


def cents_to_dollars(value: ColumnLike) -> Column:
    """Amount in cents to dollars as decimal(16,2)."""
    return (col(value).cast("decimal(18,0)") / F.lit(100)).cast("decimal(16,2)")
