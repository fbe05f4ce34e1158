"""Event rules as data.

A rule says which log rows make up a business event and which single attribute,
if any, the event carries: a column copied as it is, or the token after a marker
in a link column. Rules compile to column expressions; see
:mod:`eventmill.operators.routing`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.parsing import link_token, link_token_status

EVENT_PREFIX = "app_"

# Listing cards read "name-8 digit code": a first character in U+4E00..U+9FA5, then
# anything but a line terminator, a hyphen and eight digits at the end. These are
# Java regular expressions as Spark's rlike runs them, so "$" also accepts one final
# line terminator.
LISTING_CARD_PATTERN = "^[一-龥].*-[0-9]{8}$"
# The same pattern with "\d" read as a plain "d": what the pattern becomes when it is
# written inside a SQL string literal, whose parser drops the backslash.
LISTING_CARD_PATTERN_LITERAL_D = "^[一-龥].*-d{8}$"

# Columns an attribute may come from.
ATTRIBUTE_SOURCES = ("element_content", "url", "element_target_url")
# Columns a rule may test for equality.
MATCH_COLUMNS = ("event", "title", "element_id", "element_type", "element_content")


@dataclass(frozen=True)
class Rule:
    """One business event recognised in the tracking log.

    ``equals`` holds exact, case-sensitive equalities (NULL never matches);
    ``pattern`` is a regular expression ``element_content`` must match. The
    attribute is ``attr_source`` copied unchanged, or, with ``token_marker``, the
    token after that marker (see :func:`eventmill.functions.link_token`).
    """

    feed: str
    equals: tuple[tuple[str, str], ...] = ()
    pattern: str | None = None
    attr_name: str | None = None
    attr_source: str | None = None
    token_marker: str | None = None
    event: str = field(default="")

    def __post_init__(self) -> None:
        if not self.event:
            object.__setattr__(self, "event", EVENT_PREFIX + self.feed)
        if self.attr_name is not None and self.attr_source is None:
            raise ValueError(f"rule {self.feed}: an attribute name needs a source column")
        if self.token_marker is not None and self.attr_source is None:
            raise ValueError(f"rule {self.feed}: a token marker needs an attribute source")
        if self.token_marker == "":
            raise ValueError(f"rule {self.feed}: empty token marker")

    @property
    def kind(self) -> str:
        """``plain`` (no attribute), ``copy`` (column copied) or ``token`` (link token)."""
        if self.attr_source is None:
            return "plain"
        return "token" if self.token_marker is not None else "copy"

    def predicate(self) -> Column:
        """The rule's own condition, without the shared filter."""
        cond = F.lit(True)
        for column, value in self.equals:
            cond = cond & (F.col(column) == F.lit(value))
        if self.pattern is not None:
            cond = cond & F.col("element_content").rlike(self.pattern)
        return cond

    def source_value(self) -> Column:
        """The raw attribute source, NULL for plain rules."""
        if self.attr_source is None:
            return F.lit(None).cast("string")
        return F.col(self.attr_source)

    def token_source_value(self) -> Column:
        """The column a token is cut from, NULL unless this is a token rule."""
        if self.kind != "token":
            return F.lit(None).cast("string")
        return F.col(self.attr_source)

    def attribute_value(self) -> Column:
        """The attribute value: the copied column, the link token, or NULL."""
        if self.kind == "token":
            return link_token(F.col(self.attr_source), self.token_marker)
        return self.source_value()

    def attribute_status(self) -> Column:
        """Why the attribute cannot be built (token rules only), else NULL."""
        if self.kind == "token":
            return link_token_status(F.col(self.attr_source), self.token_marker)
        return F.lit(None).cast("string")

    def with_pattern(self, pattern: str) -> "Rule":
        """A copy of this rule testing ``element_content`` against another pattern."""
        return Rule(
            feed=self.feed,
            equals=self.equals,
            pattern=pattern,
            attr_name=self.attr_name,
            attr_source=self.attr_source,
            token_marker=self.token_marker,
            event=self.event,
        )


# The fourteen built-in rules, in the order the feeds are exported. Page titles and
# widget texts are the app's own Chinese UI strings: 首页 home tab, 搜索楼盘 listing
# search, 资讯详情 article page, 资讯列表 news list, 楼盘详情 listing detail,
# 优惠海报 promotion poster, 电话 phone button, 在线咨询 online consultation,
# 会员招募邀请函 membership invitation.
HOME_PAGE_VIEW = Rule(
    "syPageView",
    equals=(("event", "AppClick"), ("element_content", "首页"), ("element_type", "TextView")),
)
HOME_CHOOSE_CITY = Rule(
    "syChooseCity",
    equals=(("event", "AppClick"), ("element_id", "city"), ("element_type", "TextView")),
    attr_name="cityName_var",
    attr_source="element_content",
)
LISTING_LIST_CLICK = Rule(
    "lpListClick",
    pattern=LISTING_CARD_PATTERN,
    attr_name="lpName_var",
    attr_source="element_content",
)
SEARCH_RESULT_PAGE_VIEW = Rule(
    "searchResultPageView",
    equals=(("event", "Pageview"), ("title", "搜索楼盘")),
)
SEARCH_RESULT_CLICK = Rule(
    "searchResultClick",
    equals=(("event", "WebClick"), ("title", "搜索楼盘")),
    attr_name="searchWords_var",
    attr_source="element_content",
)
NEWS_BANNER_CLICK = Rule(
    "zxBannerClick",
    equals=(("event", "Pageview"), ("title", "资讯详情")),
    attr_name="zxId_var",
    attr_source="url",
    token_marker="id=",
)
NEWS_LIST_PAGE_VIEW = Rule(
    "zxListPageView",
    equals=(("event", "Pageview"), ("title", "资讯列表")),
)
NEWS_LIST_CLICK = Rule(
    "zxListClick",
    equals=(("event", "WebClick"), ("title", "资讯详情")),
    attr_name="zxName_var",
    attr_source="element_content",
)
NEWS_DETAIL_PAGE_VIEW = Rule(
    "zxDetailPageView",
    equals=(("event", "Pageview"), ("title", "资讯详情")),
    attr_name="zxUrl_var",
    attr_source="url",
)
LISTING_DETAIL_PAGE_VIEW = Rule(
    "lpDetailPageView",
    equals=(("event", "Pageview"), ("title", "楼盘详情")),
    attr_name="lpID_var",
    attr_source="url",
    token_marker="buildingId=",
)
SHARE_POSTER_CLICK = Rule(
    "fxPosterClick",
    equals=(("event", "Pageview"), ("title", "优惠海报")),
    attr_name="lpID_var",
    attr_source="url",
    token_marker="buildingId=",
)
CONTACT_PHONE_CLICK = Rule(
    "lxPhoneClick",
    equals=(("event", "WebClick"), ("title", "楼盘详情"), ("element_content", "电话")),
    attr_name="lxPhone_var",
    attr_source="element_target_url",
    token_marker="tel:",
)
CONTACT_CHAT_CLICK = Rule(
    "lxCustomerClick",
    equals=(("event", "Pageview"), ("title", "在线咨询")),
    attr_name="houseID_var",
    attr_source="url",
    token_marker="houseID=",
)
REGISTER_PAGE_VIEW = Rule(
    "registerPageView",
    equals=(("event", "Pageview"), ("title", "会员招募邀请函")),
)

BUILTIN_RULES: tuple[Rule, ...] = (
    HOME_PAGE_VIEW,
    HOME_CHOOSE_CITY,
    LISTING_LIST_CLICK,
    SEARCH_RESULT_PAGE_VIEW,
    SEARCH_RESULT_CLICK,
    NEWS_BANNER_CLICK,
    NEWS_LIST_PAGE_VIEW,
    NEWS_LIST_CLICK,
    NEWS_DETAIL_PAGE_VIEW,
    LISTING_DETAIL_PAGE_VIEW,
    SHARE_POSTER_CLICK,
    CONTACT_PHONE_CLICK,
    CONTACT_CHAT_CLICK,
    REGISTER_PAGE_VIEW,
)

RULES_BY_FEED = {rule.feed: rule for rule in BUILTIN_RULES}


def rules_from_table(rules_df: DataFrame) -> tuple[Rule, ...]:
    """Build rules from a rules table (``rule_id, feed, event_name, match_*, content_pattern,
    attr_name, attr_source, token_marker``), ordered by ``rule_id``.

    The table is configuration: every rule becomes part of the plan. So it is read to the
    driver once and compiled into the same column expressions as the built-in rules.
    """
    rows = rules_df.orderBy("rule_id").collect()
    rules = []
    for row in rows:
        data = row.asDict()
        equals = tuple(
            (column, data[f"match_{column}"])
            for column in MATCH_COLUMNS
            if data.get(f"match_{column}") is not None
        )
        source = data.get("attr_source")
        if source is not None and source not in ATTRIBUTE_SOURCES:
            raise ValueError(f"rule {data['feed']}: unknown attribute source {source!r}")
        rules.append(
            Rule(
                feed=data["feed"],
                equals=equals,
                pattern=data.get("content_pattern"),
                attr_name=data.get("attr_name"),
                attr_source=source,
                token_marker=data.get("token_marker"),
                event=data["event_name"],
            )
        )
    return tuple(rules)
