"""Source schemas for the freight feed.

Source names, JSON keys and maximum string lengths must match the upstream wire format exactly.
"""

from __future__ import annotations

from costlane.catalog.specs import Cascade, Catalog, Field, FieldType, Source

# Values of goods_status in the location register.
DISPATCHED = 2
ARRIVED = 3

# Fields shared across sources.
_ID = Field("id", FieldType.UUID, "Ссылка", key=True)
_CODE = Field("code", FieldType.TEXT, "Код", 50)
_NAME = Field("name", FieldType.TEXT, "Наименование", 50)
_LONG_NAME = Field("name", FieldType.TEXT, "Наименование", 100)
_NUMBER = Field("number", FieldType.TEXT, "Номер", 50)
_VIEW_NAME = Field("view_name", FieldType.TEXT, "Представление", 100)
_DATE = Field("date", FieldType.DATETIME, "Дата", key=True)
_PERIOD = Field("date", FieldType.DATETIME, "Период", key=True)
_REGISTRAR = Field("registrar_id", FieldType.UUID, "Регистратор", key=True)
_REGISTRAR_TYPE = Field("registrar_type", FieldType.TEXT, "ТипРегистратора", key=True)
_GOOD = Field("goods_id", FieldType.UUID, "Товар", key=True)
_COST_CATEGORY = Field("cost_category_id", FieldType.UUID, "СтатьяЗатрат", key=True)
_CARGO_CATEGORY = Field("cargo_category_id", FieldType.UUID, "КатегорияГруза")
_CLIENT = Field("client_id", FieldType.UUID, "Клиент")
_COUNTRY = Field("country_id", FieldType.UUID, "Страна")
_DEPARTMENT = Field("department_id", FieldType.UUID, "Подразделение")
_ROUTE = Field("route_id", FieldType.UUID, "Маршрут")
_WAREHOUSE = Field("warehouse_id", FieldType.UUID, "Склад")
_AMOUNT_USD = Field("amount", FieldType.MONEY, "СуммаUSD")
_STORNO = Field("storno", FieldType.BOOLEAN, "Сторно")

# Reference tables: one row per id, overwritten without history (SCD Type 1).

DEPARTMENTS = Source(
    "ref_departments", "Справочник.ПодразделенияОрганизаций", (_ID, _CODE, _NAME)
)

COUNTRIES = Source("ref_countries", "Справочник.СтраныМира", (_ID, _CODE, _NAME))

WAREHOUSES = Source(
    "ref_warehouses",
    "Справочник.тп_Склады",
    (
        _ID,
        _CODE,
        _NAME,
        Field("city_id", FieldType.UUID, "Город"),
        _COUNTRY,
        _DEPARTMENT,
        Field("telegram_address", FieldType.TEXT, "АдресСкладаТелеграм"),
        Field("customs", FieldType.BOOLEAN, "Таможня"),
    ),
)

GOODS_TYPES = Source(
    "ref_goods_types",
    "Справочник.тп_ВидыТоваров",
    (
        _ID,
        _CODE,
        _NAME,
        Field("is_group", FieldType.BOOLEAN, "ЭтоГруппа"),
        _CARGO_CATEGORY,
        Field("parent_id", FieldType.UUID, "Родитель"),
    ),
)

PRICE_TYPES = Source(
    "ref_price_types",
    "Справочник.тп_ВидыЦенИСкидок",
    (_ID, _CODE, _LONG_NAME, Field("movement_type", FieldType.TEXT, "ТипДвижения", 50)),
)

CLIENTS = Source(
    "ref_clients",
    "Справочник.тп_Клиенты",
    (
        _ID,
        Field("code", FieldType.TEXT, "КодКлиента", 50),
        _NAME,
        Field("client_lastname", FieldType.TEXT, "КлиентФамилия", 50),
        Field("client_firstname", FieldType.TEXT, "КлиентИмя", 50),
        Field("client_passport_number", FieldType.TEXT, "КлиентНомерПаспорта", 20),
        Field("client_passport_series", FieldType.TEXT, "КлиентСерияПаспорта", 20),
        Field(
            "client_phone_telegram", FieldType.TEXT, "КлиентНомерТелефонаТелеграм", 50
        ),
        Field("client_phone", FieldType.TEXT, "КлиентНомерТелефона", 50),
        Field("repr_lastname", FieldType.TEXT, "ПредставительФамилия", 50),
        Field("repr_firstname", FieldType.TEXT, "ПредставительИмя", 50),
        Field("repr_passport_series", FieldType.TEXT, "ПредставительСерияПаспорта", 20),
        Field("repr_passport_number", FieldType.TEXT, "ПредставительНомерПаспорта", 20),
        Field("repr_phone", FieldType.TEXT, "ПредставительТелефона", 50),
        Field("rg_lastname", FieldType.TEXT, "РГФамилия", 50),
        Field("rg_passport_series", FieldType.TEXT, "РГСерияПаспорта", 20),
        Field("rg_passport_number", FieldType.TEXT, "РГНомерПаспорта", 20),
        Field("rg_phone", FieldType.TEXT, "РГНомерТелефона", 50),
        Field("rg_name", FieldType.TEXT, "РегиональныйПредставитель", 100),
    ),
)

CATALOGUES = (
    DEPARTMENTS,
    COUNTRIES,
    WAREHOUSES,
    GOODS_TYPES,
    PRICE_TYPES,
    CLIENTS,
    Source("ref_cost_categories", "Справочник.тп_СтатьиЗатрат", (_ID, _CODE, _NAME)),
    Source("ref_types_transport", "Справочник.тп_ВидыТранспорта", (_ID, _CODE, _NAME)),
    Source("ref_package_types", "Справочник.тп_ТипыУпаковок", (_ID, _CODE, _NAME)),
    Source("ref_cities", "Справочник.тп_Города", (_ID, _CODE, _NAME, _COUNTRY)),
    Source("ref_counterparties", "Справочник.Контрагенты", (_ID, _NAME)),
    Source(
        "ref_transports",
        "Справочник.тп_Машины",
        (_ID, _NAME, Field("type_transport_id", FieldType.UUID, "ВидТранспорта")),
    ),
    Source(
        "ref_routes",
        "Справочник.тп_Маршруты",
        (
            _ID,
            _NAME,
            Field("out_city_id", FieldType.UUID, "ГородОтправитель"),
            Field("in_city_id", FieldType.UUID, "ГородПолучатель"),
        ),
    ),
    Source(
        "ref_cargo_categories", "Справочник.тп_КатегорияГруза", (_ID, _CODE, _LONG_NAME)
    ),
)

GOODS = Source(
    "ref_goods",
    "Товары",
    (
        Field("id", FieldType.UUID, "Товар", key=True),
        Field("barcode", FieldType.TEXT, "ШК"),
        Field("receipt_id", FieldType.UUID, "ПриемТовара"),
        _CLIENT,
        Field("package_type_id", FieldType.UUID, "ТипУпаковки"),
        Field("goods_type_id", FieldType.UUID, "ВидТовара"),
        Field("volume", FieldType.DOUBLE, "Объем"),
        Field("weight", FieldType.DOUBLE, "Вес"),
        Field("length", FieldType.DOUBLE, "Длина"),
        Field("width", FieldType.DOUBLE, "Ширина"),
        Field("height", FieldType.DOUBLE, "Высота"),
        Field("price", FieldType.DOUBLE, "Цена"),
        Field("price_per_m3", FieldType.DOUBLE, "ЦенаЗаКуб"),
        Field("price_per_ton", FieldType.DOUBLE, "ЦенаЗаТонну"),
        Field("amount", FieldType.MONEY, "Сумма"),
        Field("is_mail", FieldType.BOOLEAN, "ЭтоПочта"),
        Field("is_return", FieldType.BOOLEAN, "ВозвратТовара"),
        Field("by_weight", FieldType.BOOLEAN, "ПоВесу"),
        Field("place_number", FieldType.INT, "НомерМеста"),
        Field("total_places", FieldType.INT, "ВсегоМест"),
        Field("order_number", FieldType.TEXT, "НомерОрдера"),
        Field("days_in_transit", FieldType.INT, "ДнейВПути"),
        Field("arrival_date", FieldType.DATETIME, "ДатаПрибытияИлиТекущая"),
        Field("total_amount", FieldType.MONEY, "СуммаВсего"),
    ),
    large=True,
)

# Document headers and line items.

TRANSFERS = Source(
    "doc_transfers",
    "Документ.тп_ПеремещениеТовара",
    (
        _ID,
        _DATE,
        _NUMBER,
        Field("type_transfer", FieldType.TEXT, "ВидПеремещения", 50),
        Field("out_warehouse_id", FieldType.UUID, "СкладОтправитель"),
        Field("in_warehouse_id", FieldType.UUID, "СкладПолучатель"),
        _ROUTE,
        Field("transport_id", FieldType.UUID, "ТранспортноеСредство"),
        Field("document_id", FieldType.UUID, "ДокументОснование"),
        _CARGO_CATEGORY,
        _VIEW_NAME,
    ),
    by_month=True,
    large=True,
)

TRANSFER_LINKS = Source(
    "doc_link_goods_transfers",
    "Документ.тп_ПеремещениеТовара.Товары",
    (Field("transfer_id", FieldType.UUID, "СсылкаДокумента", key=True), _GOOD),
    large=True,
)

RECEIPTS = Source(
    "doc_receipts",
    "Документ.тп_ПриемТовара",
    (
        _ID,
        _DATE,
        _NUMBER,
        _WAREHOUSE,
        _CLIENT,
        Field("shop_address", FieldType.TEXT, "АдресМагазинаНаименование", 200),
        Field("shop_phone", FieldType.TEXT, "ТелефонМагазина", 50),
        Field("shop_name", FieldType.TEXT, "НаименованиеМагазина", 100),
        _VIEW_NAME,
    ),
    large=True,
)

RECEIPT_LINKS = Source(
    "doc_link_goods_receipts",
    "Документ.тп_ПриемТовара.Товары",
    (Field("receipt_id", FieldType.UUID, "СсылкаДокумента", key=True), _GOOD),
    large=True,
)


def _build_document_source(
    table_name: str, source_name: str, view_name_length: int = 255
) -> Source:
    date = Field("date", FieldType.DATETIME, "Дата")
    view_name = Field("view_name", FieldType.TEXT, "Представление", view_name_length)
    return Source(table_name, source_name, (_ID, date, _NUMBER, view_name))


HEADER_ONLY_DOCUMENTS = (
    _build_document_source(
        "doc_discounts_on_goods", "Документ.тп_СкидкиНаТовар", view_name_length=100
    ),
    _build_document_source(
        "doc_additional_transfer_costs",
        "Документ.тп_ДополнительныеРасходыНаПеремещение",
    ),
    _build_document_source("doc_debt_return", "Документ.тп_ВозвратДолга"),
    _build_document_source(
        "doc_freight_rate_change", "Документ.тп_ИзменениеСтавкиЗаПеревозку"
    ),
    _build_document_source(
        "doc_registers_adjustment", "Документ.тп_КорректировкаРегистров"
    ),
    _build_document_source(
        "doc_goods_acceptance_correction", "Документ.тп_ИсправлениеПриемаТовара"
    ),
    _build_document_source(
        "doc_mutual_settlement_correction", "Документ.тп_ИсправлениеВзаиморасчетов"
    ),
    _build_document_source(
        "doc_barcode_recalculation", "Документ.тп_ПересчетШКПоПеремещениям"
    ),
    _build_document_source(
        "doc_delivery_transfer", "Документ.тп_ПеремещениеПодДоставку"
    ),
    _build_document_source("doc_additional_costs", "Документ.тп_ДополнительныеРасходы"),
    _build_document_source("doc_payment_receipt", "Документ.тп_ПриемОплаты"),
    _build_document_source("doc_goods_return", "Документ.тп_ВозвратТовара"),
    _build_document_source(
        "doc_payment_return_link", "ДокументСсылка.тп_ВозвратОплаты"
    ),
    _build_document_source(
        "doc_express_acceptance_recalculation_link",
        "ДокументСсылка.тп_ПересчетЭкспрессПриемок",
    ),
)

# Registers: fact tables of dated rows. Each row belongs to its registrar, the document that posted it.

LOCATIONS = Source(
    "reg_goods_location",
    "МестонахождениеТовара",
    (
        _REGISTRAR,
        _PERIOD,
        _GOOD,
        _REGISTRAR_TYPE,
        _WAREHOUSE,
        Field("car_id", FieldType.UUID, "Машина"),
        Field("arrival_route_id", FieldType.UUID, "МаршрутПрихода"),
        Field("sender_warehouse_id", FieldType.UUID, "СкладОтправитель"),
        Field("goods_status", FieldType.INT, "СтатусТовара"),
    ),
    by_month=True,
    large=True,
)

DIRECT_EXPENSES = Source(
    "reg_direct_expenses",
    "ПрямыеЗатраты",
    (
        _REGISTRAR,
        Field("goods_doc_id", FieldType.UUID, "ДокументСТоварами", key=True),
        _DATE,
        Field("registrar_type", FieldType.TEXT, "ТипРегистратора", 128, key=True),
        Field("goods_doc_type", FieldType.TEXT, "ТипДокументаСТоварами", 128),
        _COST_CATEGORY,
        _ROUTE,
        _DEPARTMENT,
        Field("amount", FieldType.MONEY, "СуммаСтавка"),
    ),
    by_month=True,
    large=True,
)

WAREHOUSE_EXPENSES = Source(
    "reg_warehouse_expenses",
    "СкладскиеЗатраты",
    (
        _REGISTRAR,
        _PERIOD,
        Field("movement_type", FieldType.TEXT, "ВидДвижения"),
        Field("organization_id", FieldType.UUID, "Организация"),
        _COST_CATEGORY,
        _DEPARTMENT,
        _AMOUNT_USD,
        _STORNO,
    ),
    by_month=True,
)

GENERAL_EXPENSES = Source(
    "reg_general_expenses",
    "ОбщиеЗатраты",
    (
        _REGISTRAR,
        _PERIOD,
        _COST_CATEGORY,
        Field("is_previous_period", FieldType.BOOLEAN, "ЭтоРасходПрошлогоПериода"),
        _AMOUNT_USD,
    ),
    by_month=True,
)

PAYMENTS = Source(
    "reg_cost_and_payment_goods",
    "ТЗСтоимостьИОплатаТоваров",
    (
        _REGISTRAR,
        _DATE,
        _GOOD,
        _REGISTRAR_TYPE,
        Field("amount", FieldType.DOUBLE, "Сумма"),
        Field("price_type_id", FieldType.UUID, "ВидЦены"),
        _STORNO,
    ),
    large=True,
)

# Tombstone queue: each row marks one object for deletion.

DELETION_QUEUE = Source(
    "deleted_object",
    "ТП_ДанныеНаУдаление",
    (
        Field("object_id", FieldType.UUID, "Данные", key=True),
        Field("name_metadata", FieldType.TEXT, "НаименованиеМетаданных", key=True),
    ),
    scope_width=2,
)

FREIGHT_CATALOG = Catalog(
    sources=(
        *CATALOGUES,
        GOODS,
        TRANSFERS,
        TRANSFER_LINKS,
        RECEIPTS,
        RECEIPT_LINKS,
        *HEADER_ONLY_DOCUMENTS,
        LOCATIONS,
        DIRECT_EXPENSES,
        WAREHOUSE_EXPENSES,
        GENERAL_EXPENSES,
        PAYMENTS,
        DELETION_QUEUE,
    ),
    cascades=(
        Cascade(TRANSFERS.source_name, TRANSFER_LINKS.table_name, "transfer_id"),
        Cascade(TRANSFERS.source_name, LOCATIONS.table_name, "registrar_id"),
        Cascade(TRANSFERS.source_name, DIRECT_EXPENSES.table_name, "goods_doc_id"),
        Cascade(RECEIPTS.source_name, RECEIPT_LINKS.table_name, "receipt_id"),
        Cascade(RECEIPTS.source_name, GOODS.table_name, "receipt_id"),
        Cascade(RECEIPTS.source_name, LOCATIONS.table_name, "registrar_id"),
    ),
)
