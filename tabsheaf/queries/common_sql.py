"""Shared pieces of the DuckDB statements that restate the queries, which the tests compare them with."""

from __future__ import annotations

# DuckDB rounds long decimals when it parses JSON, so compact JSON is cut into values with a pattern.
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_MAX_NESTING = 5


def _nested_json_pattern(depth: int) -> str:
    inner = f"|{_nested_json_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^\[\]{{}}"]|{_JSON_STRING_PATTERN}{inner})*[\]}}]'


def tokenize_json(json_text: str) -> str:
    """The elements of an array, or the names and values of an object in turn, as JSON texts."""
    return rf"""regexp_extract_all({json_text}[2:-2], '{_JSON_STRING_PATTERN}|[^,:\[\]{{}}"]+|{_nested_json_pattern(_MAX_NESTING)}')"""


def token_to_text(token: str) -> str:
    return f"""case when {token}[1] = '"' then {token}::json->>'$' else nullif({token}, 'null') end"""


def try_parse_json_sql(json_text: str) -> str:
    return f"(case when json_valid({json_text}) then {json_text} end)::json"


def cast_text_sql(text: str, field_type: str) -> str:
    def cast_if(pattern: str, sql_type: str) -> str:
        return f"case when regexp_full_match({text}, ' *{pattern} *') then try_cast(trim({text}) as {sql_type}) end"

    number = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
    day = r"\d{4}-\d\d-\d\d"
    return {
        "integer": cast_if(r"[+-]?\d+", "bigint"),
        "year": cast_if(r"[+-]?\d+", "int"),
        "number": cast_if(number, "decimal(38,18)"),
        "float": f"case when abs(try_cast({text} as double)) < 1e20 then {cast_if(number, 'double')} end",
        "boolean": f"""case when lower(trim({text})) in ('true', 't', 'yes', 'y', 'on', '1') then true
                            when lower(trim({text})) in ('false', 'f', 'no', 'n', 'off', '0') then false end""",
        "date": cast_if(day, "date"),
        "datetime": cast_if(day + r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "timestamp"),
        "array": f"case when json_type({try_parse_json_sql(text)}) = 'ARRAY' then json_extract_string({try_parse_json_sql(text)}, '$[*]') end",
        "object": f"case when json_type({try_parse_json_sql(text)}) = 'OBJECT' then {text} end",
        "string": text,
    }[field_type]


def is_type_mismatch_sql(text: str, field_type: str) -> str:
    kinds = {
        kind: kind
        for kind in (
            "integer",
            "year",
            "number",
            "float",
            "boolean",
            "date",
            "datetime",
            "array",
            "object",
        )
    }
    kinds |= {"bigint": "integer", "timestamp": "datetime"}
    cases = " ".join(
        f"when '{name}' then ({cast_text_sql(text, kind)}) is null"
        for name, kind in kinds.items()
    )
    return f"({text} is not null and case {field_type} {cases} else false end)"


def normalize_term_sql(text: str) -> str:
    marks = r'+/,;:(){}\[\]="'
    terms = rf"regexp_replace({text}, '[\s\v]*[{marks}][\s\v{marks}]*|[\s\v]+[-–][\s\v]+', ' , ', 'g')"
    return rf"lower(trim(regexp_replace(trim({terms}, ' ,'), '[\s\v|]+([.''][\s\v|]+)?', ' ', 'g'), ' '))[:320]"


def base_name_sql(name: str) -> str:
    words = rf"regexp_replace(replace(strip_accents(coalesce({name}, '')), 'ß', 'ss'), '[^\pL\p{{Nd}}_()]+', '_', 'g')"
    return f"lower(regexp_replace(trim({words}, '_'), '[()_]+', '_', 'g'))"


def descriptor_columns_sql(descriptor: str) -> str:
    """The select items `field_names`, `field_types` and `key_names` of a JSON descriptor."""
    key = f"if(({descriptor}->>'primaryKey') is null, {descriptor}->'$.schema.primaryKey', {descriptor}->'primaryKey')"
    return f"""
        coalesce(json_transform(json_extract({descriptor}, '$.schema.fields'), '["json"]'), []) as fields,
        [json_extract_string(field, 'name') for field in fields] as field_names,
        [json_extract_string(field, 'type') for field in fields] as field_types,
        case when json_type({key}) = 'VARCHAR' then [json_extract_string({key}, '$')]
             else nullif(json_extract_string({key}, '$[*]'), []) end as key_names"""


# Opens a `with` clause: the described `datasets`, their `stored_rows`, and one row of `cell_values` per cell.
WITH_STORE = f"""
with recursive datasets as (
    select *, {try_parse_json_sql("info")} as descriptor, {descriptor_columns_sql("descriptor")}
    from dataset_meta
), keyed_datasets as (
    select *, [coalesce(list_position(field_names, name), list_position(base_names, {base_name_sql("name")}))
               for name in key_names] as key_positions
    from (select *, [{base_name_sql("name")} for name in field_names] as base_names from datasets)
), all_fields as (
    select dataset_id, urn, generate_subscripts(fields, 1)::int as field_pos, unnest(field_names) as field_name,
           unnest(field_types) as field_type, json_extract_string(unnest(fields), 'description') as field_desc
    from datasets
), unpacked as not materialized (
    select * exclude (texts), generate_subscripts(texts, 1)::int as pos, unnest(texts) as row_json
    from (select chunk_id, dataset_id, urn, layout, field_names, field_types,
                 case when layout in ('tab-1apr', 'tab-1opr') then [j]
                      when layout in ('tab-aoa', 'tab-aoo') and j[1] = '[' then {tokenize_json("j")} end as texts
          from dataset_chunks join datasets using (dataset_id))
), stored_rows as not materialized (
    select *, row_number() over (partition by urn order by chunk_id, pos) as row_no,
           [{token_to_text("token")} for token in raw_cells] as cells
    from (select *, list_transform(field_names, lambda name, i:
                        if(row_json[1] = '[', parts[i], parts[2 * list_position(members, name)])) as raw_cells
          from (select *, [json_extract_string(parts[i], '$') for i in range(1, len(parts), 2)
                           if row_json[1] = '{{'] as members
                from (select *, {tokenize_json("row_json")} as parts from unpacked)))
), cell_values as not materialized (
    select chunk_id, pos, dataset_id, generate_subscripts(cells, 1)::int as field_pos,
           unnest(field_types) as field_type, unnest(cells) as value
    from stored_rows
)"""


def view(urn: str, columns: str) -> str:
    """A dataset's typed view for use after `WITH_STORE`. `columns` reads like 'id:integer name', in field order."""
    items = [
        f"{cast_text_sql(f'cells[{position}]', field_type or 'string')} as {name}"
        for position, (name, _, field_type) in enumerate(
            (column.partition(":") for column in columns.split()), start=1
        )
    ]
    return f"(select chunk_id, pos, row_no, cells, {', '.join(items)} from stored_rows where urn = '{urn}')"


# The columns that `view` adds to the dataset's own.
EXCLUDE_METADATA_COLUMNS = "exclude (chunk_id, pos, row_no, cells)"

CITY_COLUMNS = "name state extid statid lexlabel creation:integer extinction:integer postalcode_ranges notes"
PAYMENTS = view(
    "fiscal:payments",
    "payment_id:integer paid_at:datetime state city postal_code payee amount:number planned:number rate:float "
    "settled:boolean tags:array memo",
)
CITIES = view("geo:city_codes", CITY_COLUMNS)
CITY_UPDATES = view("geo:city_updates", CITY_COLUMNS)
CITY_SYNONYMS = view("geo:city_synonyms", "state lexlabel synonym")
STATES = view("geo:state_codes", "subdivision name_prefix name id:integer country")
LANGUAGE_TAGS = view(
    "ref:language_tags",
    "lang langtype territory revgendate defs:integer dftlang:boolean file",
)
LANGUAGES = view("ref:language_codes", "alpha2 english")
COUNTRIES = view("ref:country_codes", "official_name_en iso3166_1_alpha_2")
