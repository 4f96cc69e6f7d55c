"""Parse JSON and validate it against JSON Schemas (draft 2020-12) using SQL over Spark's variant type.

A schema is compiled once into a map of typed rules, one per subschema and keyed by JSON Pointer, so a
local ``$ref`` is a lookup and may be recursive. Each value is then traversed breadth-first within its row.
Each branch of ``anyOf``, ``oneOf``, ``not`` and ``if`` collects violations in its own scope, and those
keywords are resolved afterwards, innermost first. A value subject to any of the ``UNSUPPORTED_KEYWORDS``
fails validation rather than passing silently. ``format`` is only an annotation, as in the standard.
"""

from __future__ import annotations

from sunledger.functions.sql import any_of, comma_join, string_array

UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "contains",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
    "propertyNames",
    "unevaluatedItems",
    "unevaluatedProperties",
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_VIOLATIONS_TYPE = "array<struct<scope: long, text: string>>"
_BRANCH_NODE_TYPE = "struct<id: long, scope: long, path: string, applied: array<struct<keyword: string, key: string>>>"

# Keywords whose value is a map of subschemas, an array of subschemas, or a single subschema.
_SCHEMA_MAP_KEYWORDS = ("$defs", "definitions", "properties", "patternProperties")
_SCHEMA_ARRAY_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_SINGLE_SCHEMA_KEYWORDS = ("additionalProperties", "items", "not", "if", "then", "else")
# In-place applicators: their subschemas apply to the value itself, not to its properties or items.
_IN_PLACE_KEYWORDS = ("allOf", "anyOf", "oneOf", "not", "if", "then", "else")

# SQL has no while loop, so traversal runs in batches of this many levels and skips the rest once finished.
_STRIDES = (4, 28, 4064)

# Limit keyword -> (JSON type it applies to, SQL template for the failure condition).
_LIMIT_CHECKS = {
    "minimum": ("number", "{} > double(node.value)"),
    "maximum": ("number", "{} < double(node.value)"),
    "exclusiveMinimum": ("number", "{} >= double(node.value)"),
    "exclusiveMaximum": ("number", "{} <= double(node.value)"),
    "multipleOf": (
        "number",
        "abs({0} * rint(try_divide(double(node.value), {0})) - double(node.value)) > 1e-15 * abs(double(node.value))",
    ),
    "minLength": ("string", "{} > length(string(node.value))"),
    "maxLength": ("string", "{} < length(string(node.value))"),
    "minItems": ("array", "{} > size(node.items)"),
    "maxItems": ("array", "{} < size(node.items)"),
    "minProperties": ("object", "{} > size(node.members)"),
    "maxProperties": ("object", "{} < size(node.members)"),
}

_NODE_JSON_TYPE = """CASE WHEN node.members IS NOT NULL THEN 'object' WHEN node.items IS NOT NULL THEN 'array' ELSE coalesce(
    map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(node.value)], 'number') END"""


def parse(text: str) -> str:
    """Return SQL that parses text into a variant with sorted keys, or null unless it is exactly one JSON value.

    Spark's parser ignores trailing content, so this also checks that a sentinel appended to the text is parsed.
    """
    with_sentinel = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_single_value = (
        f"try_variant_get({with_sentinel}, '$[1]', 'bigint') = xxhash64({text})"
    )
    return f"IF({is_single_value}, try_parse_json({text}), NULL)"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _traverse(start: str, step: str) -> str:
    """Return SQL that applies ``step`` to the state struct ``walk`` until its ``open`` array is empty."""
    inner_loop = f"aggregate(sequence(1, stride), reached, (walk, level) -> IF(size(walk.open) = 0, walk, {step}))"
    strides = f"array({comma_join(map(str, _STRIDES))})"
    return f"aggregate({strides}, {start}, (reached, stride) -> IF(size(reached.open) = 0, reached, {inner_loop}))"


def _escape_json_pointer(name: str) -> str:
    return f"replace(replace({name}, '~', '~0'), '/', '~1')"


def _get_keyword(name: str, sql_type: str = "variant") -> str:
    return f"""try_variant_get(node.schema, '$["{name}"]', '{sql_type}')"""


def _get_subschemas(keywords: tuple[str, ...]) -> str:
    """Return SQL for the subschemas of ``node`` under the given keywords, as (keyword, key, schema) structs."""

    def get_keyword_subschemas(keyword: str) -> str:
        def build_child(step: str, schema: str) -> str:
            return f"struct('{keyword}' AS keyword, node.key || '/{keyword}' || {step} AS key, {schema} AS schema)"

        if keyword in _SCHEMA_MAP_KEYWORDS:
            members = f"map_entries(coalesce({_get_keyword(keyword, _OBJECT)}, map()))"
            return f"""transform({members}, member -> {build_child("'/' || " + _escape_json_pointer("member.key"), "member.value")})"""
        if keyword in _SCHEMA_ARRAY_KEYWORDS:
            items = f"coalesce({_get_keyword(keyword, _ARRAY)}, array())"
            return f"""transform({items}, (item, place) -> {build_child("'/' || place", "item")})"""
        return f"""array({build_child("''", _get_keyword(keyword))})"""

    return f"filter(concat({comma_join(map(get_keyword_subschemas, keywords))}), child -> child.schema IS NOT NULL)"


def _compile_rule() -> str:
    """Return SQL for the typed keywords of ``node``. ``applied`` lists further rules for the same value."""
    schema_json = "to_json(node.schema)"
    ref = _get_keyword("$ref", "string")
    pattern = _get_keyword("pattern", "string")
    pointer = "IF(startswith(ref, '#'), try_url_decode(replace(substr(ref, 2), '+', '%2B')), NULL)"
    ref_targets = f"transform(array_compact(array({ref})), ref -> struct('$ref' AS keyword, {pointer} AS key))"
    member_patterns = (
        f"map_keys(coalesce({_get_keyword('patternProperties', _OBJECT)}, map()))"
    )
    limits = {
        name: f"try_cast(to_json({_get_keyword(name)}) AS double)"
        for name in _LIMIT_CHECKS
    }
    limits_are_numeric = " AND ".join(
        f"isnull({_get_keyword(name)}) = isnull({limit})"
        for name, limit in limits.items()
    )
    # Validate patterns up front, because matching against an invalid regex would fail the whole job.
    is_valid_regex = "own IS NULL OR try_reflect('java.util.regex.Pattern', 'compile', own) IS NOT NULL"
    return f"""struct(
        node.key AS key,
        left({schema_json}, 1) IN ('{{', 't', 'f') AND {limits_are_numeric}
            AND forall(array({pattern}) || {member_patterns}, own -> {is_valid_regex}) AS is_sound,
        {schema_json} != 'false' AS allowed,
        nullif(coalesce({_get_keyword('type', 'array<string>')}, array({_get_keyword('type', 'string')})), array(NULL))
            AS types,
        transform({_get_keyword('enum', _ARRAY)}, choice -> to_json(choice)) AS choices,
        to_json({_get_keyword('const')}) AS const,
        {_get_keyword('required', 'array<string>')} AS required,
        {pattern} AS pattern,
        nullif({_get_keyword('uniqueItems', 'boolean')}, false) AS uniqueItems,
        {comma_join(f"{limit} AS {name}" for name, limit in limits.items())},
        {member_patterns} AS member_patterns,
        {ref_targets} || transform({_get_subschemas(_IN_PLACE_KEYWORDS)}, own -> struct(own.keyword AS keyword, own.key AS key))
            AS applied,
        array_intersect({string_array(UNSUPPORTED_KEYWORDS)}, coalesce(json_object_keys({schema_json}), array())) AS unsupported)"""


def compile_schema(schema_text: str) -> str:
    """Return SQL that compiles a schema into a map of rules, or null if the schema is malformed.

    A schema is malformed if it is not valid JSON, or contains a subschema that is neither an object nor a
    boolean, a non-numeric limit, an invalid regex, or a ``$ref`` that does not resolve to a local subschema.
    """
    root = f"array(struct('' AS keyword, '' AS key, {parse(schema_text)} AS schema))"
    children = f"flatten(transform(walk.open, node -> {_get_subschemas(_SCHEMA_MAP_KEYWORDS + _SCHEMA_ARRAY_KEYWORDS + _SINGLE_SCHEMA_KEYWORDS)}))"
    subschemas = _traverse(
        start=_let("root", root, "struct(root AS open, slice(root, 1, 0) AS seen)"),
        step=f"struct({children} AS open, walk.seen || walk.open AS seen)",
    )
    all_refs_resolve = "size(array_except(flatten(found.applied).key, found.key)) = 0"
    rules = f"IF(forall(found, rule -> rule.is_sound) AND {all_refs_resolve}, map_from_arrays(found.key, found), NULL)"
    return _let(
        "found", f"transform({subschemas}.seen, node -> {_compile_rule()})", rules
    )


def _collect_failed_checks(checks: dict[str, str]) -> str:
    """Return SQL for the names whose failure condition is true. Most values are valid, so test for that first."""
    cases = comma_join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return f"IF({any_of(checks.values())}, array_compact(array({cases})), array())"


def _find_failed_keywords() -> str:
    """Return SQL for the keywords that ``node`` violates directly, checking only those for its JSON type."""

    def equals(json: str) -> str:
        return f"IF(kind = 'number', try_cast({json} AS double) <=> double(node.value), {json} = to_json(node.value))"

    matches_integer = "kind = 'number' AND array_contains(node.rule.types, 'integer') AND double(node.value) % 1 = 0"
    common_checks = {
        "not allowed": "NOT node.rule.allowed",
        "type": f"NOT (array_contains(node.rule.types, kind) OR {matches_integer})",
        "enum": f"NOT exists(node.rule.choices, choice -> {equals('choice')})",
        "const": f"node.rule.const IS NOT NULL AND NOT {equals('node.rule.const')}",
    }
    type_specific_checks = _LIMIT_CHECKS | {
        "required": (
            "object",
            "exists({}, needed -> NOT map_contains_key(node.members, needed))",
        ),
        "pattern": ("string", "NOT regexp_like(string(node.value), {})"),
        "uniqueItems": (
            "array",
            "size(array_distinct(transform(node.items, own -> to_json(own)))) < size(node.items)",
        ),
    }
    checks_by_type = {
        json_type: dict(common_checks) for json_type, _ in type_specific_checks.values()
    }
    for keyword, (json_type, template) in type_specific_checks.items():
        constraint = f"node.rule.{keyword}"
        checks_by_type[json_type][
            keyword
        ] = f"{constraint} IS NOT NULL AND {template.format(constraint)}"
    cases = " ".join(
        f"WHEN '{json_type}' THEN {_collect_failed_checks(checks)}"
        for json_type, checks in checks_by_type.items()
    )
    return _let(
        "kind",
        _NODE_JSON_TYPE,
        f"CASE kind {cases} ELSE {_collect_failed_checks(common_checks)} END",
    )


def _find_failed_combinators() -> str:
    """Return SQL for the combinators that ``node`` violates, given the keywords of the branches that ``passed``."""

    def fails(keyword: str) -> str:
        return f"array_contains(node.applied.keyword, '{keyword}') AND NOT array_contains(passed, '{keyword}')"

    return _collect_failed_checks(
        {
            "anyOf": fails("anyOf"),
            "oneOf": f"{fails('oneOf')} OR size(filter(passed, keyword -> keyword = 'oneOf')) > 1",
            "not": "array_contains(passed, 'not')",
            "then": f"array_contains(passed, 'if') AND {fails('then')}",
            "else": f"{fails('if')} AND {fails('else')}",
        }
    )


def _build_violations(names: str, scope: str = "node.scope") -> str:
    """Return SQL for one violation of ``node`` per name. Violations in scope 0, the root, are always reported."""
    return f"transform({names}, name -> struct({scope} AS scope, node.path || ': ' || name AS text))"


def _build_node(
    node_id: str,
    scope: str,
    path: str,
    rule: str,
    value: str,
    visited: str = "array_repeat('', 0)",
) -> str:
    """Return SQL pairing a value with a rule. ``visited`` holds the rule keys that led here for the same value."""
    return f"""struct({node_id} AS id, {scope} AS scope, {path} AS path, {rule} AS rule, {value} AS value,
        try_cast({value} AS {_OBJECT}) AS members, try_cast({value} AS {_ARRAY}) AS items, {visited} AS trail)"""


def _expand_children(rules: str) -> str:
    """Return SQL for the children of ``node``: its value under each in-place rule, plus its properties or items."""

    def lookup_rule(keyword: str, step: str = "''") -> str:
        return f"{rules}[node.rule.key || '/{keyword}' || {step}]"

    branch_id = "xxhash64(node.id, own.key)"
    scope = f"IF(own.keyword IN ('$ref', 'allOf'), node.scope, {branch_id})"
    in_place_node = _build_node(
        branch_id,
        scope,
        "node.path",
        f"{rules}[own.key]",
        "node.value",
        "node.trail || array(node.rule.key)",
    )

    matching_patterns = (
        "filter(node.rule.member_patterns, own -> regexp_like(member.key, own))"
    )
    pattern_rules = f"transform({matching_patterns}, own -> {lookup_rule('patternProperties/', _escape_json_pointer('own'))})"
    property_rule = lookup_rule("properties/", _escape_json_pointer("member.key"))
    fallback_rule = lookup_rule("additionalProperties")
    member_rules = f"""IF(size(node.rule.member_patterns) > 0 AND size({matching_patterns}) > 0,
        array({property_rule}) || {pattern_rules}, array(coalesce({property_rule}, {fallback_rule})))"""
    member_node = _build_node(
        "xxhash64(node.id, member.key, fit.key)",
        "node.scope",
        "node.path || '.' || member.key",
        "fit",
        "member.value",
    )

    item_rule = (
        f"coalesce({lookup_rule('prefixItems/', 'place')}, {lookup_rule('items')})"
    )
    item_node = _build_node(
        "xxhash64(node.id, place)",
        "node.scope",
        "node.path || '[' || place || ']'",
        item_rule,
        "item",
    )
    nested_nodes = f"""CASE
        WHEN node.members IS NOT NULL
            THEN flatten(transform(map_entries(node.members), member -> transform({member_rules}, fit -> {member_node})))
        WHEN node.items IS NOT NULL THEN transform(node.items, (item, place) -> {item_node})
        ELSE array() END"""
    has_unvisited_rule = (
        "child.rule IS NOT NULL AND NOT array_contains(child.trail, child.rule.key)"
    )
    children = f"IF(size(node.rule.applied) = 0, array(), transform(node.rule.applied, own -> {in_place_node})) || {nested_nodes}"
    is_leaf = (
        "node.members IS NULL AND node.items IS NULL AND size(node.rule.applied) = 0"
    )
    return f"IF({is_leaf}, array(), filter({children}, child -> {has_unvisited_rule}))"


def _resolve_branches(branch_nodes: str, violations: str) -> str:
    """Return SQL that extends ``violations`` with those of ``branch_nodes``, grouped by level, deepest first."""
    passed = "filter(node.applied, own -> NOT array_contains(scopes, xxhash64(node.id, own.key))).keyword"
    level_violations = f"flatten(transform(nodes, node -> {_let('passed', passed, _build_violations(_find_failed_combinators()))}))"
    return f"aggregate({branch_nodes}, {violations}, (known, nodes) -> known || {_let('scopes', 'known.scope', level_violations)})"


def find_violations(value: str, rules: str) -> str:
    """Return SQL for a variant's sorted violations of :func:`compile_schema` rules, e.g. ``$.limit: maximum``.

    A value that cannot be validated is reported as ``unsupported`` plus the keyword, ``circular $ref`` if
    a rule refers back to itself for the same value, or ``too deep`` beyond about 4,000 nested rules.
    """
    is_circular = "exists(node.rule.applied, own -> own.key = node.rule.key OR array_contains(node.trail, own.key))"
    unsupported = (
        "transform(node.rule.unsupported, keyword -> 'unsupported ' || keyword)"
    )
    schema_errors = _build_violations(
        f"{unsupported} || IF({is_circular}, array('circular $ref'), array())",
        scope="0L",
    )
    schema_errors = f"IF(size(node.rule.applied) = 0 AND size(node.rule.unsupported) = 0, array(), {schema_errors})"
    branch_nodes = """transform(
        filter(walk.open, node -> size(node.rule.applied) > 0),
        node -> struct(node.id AS id, node.scope AS scope, node.path AS path, node.rule.applied AS applied))"""
    final_state = _traverse(
        start=f"""struct(
            array({_build_node("0L", "0L", "'$'", f"{rules}['']", value)}) AS open,
            CAST(array() AS {_VIOLATIONS_TYPE}) AS faults,
            CAST(array() AS array<array<{_BRANCH_NODE_TYPE}>>) AS branching)""",
        step=f"""struct(
            flatten(transform(walk.open, node -> {_expand_children(rules)})) AS open,
            walk.faults || flatten(transform(walk.open, node -> {_build_violations(_find_failed_keywords())} || {schema_errors})) AS faults,
            filter(array({branch_nodes}), nodes -> size(nodes) > 0) || walk.branching AS branching)""",
    )
    depth_errors = "transform(done.open, node -> node.path || ': too deep')"
    root_violations = f"filter({_resolve_branches('done.branching', 'done.faults')}, fault -> fault.scope = 0).text"
    is_trivially_valid = (
        "size(done.faults) = 0 AND size(done.branching) = 0 AND size(done.open) = 0"
    )
    return _let(
        "done",
        final_state,
        f"IF({is_trivially_valid}, array(), sort_array(array_distinct({root_violations} || {depth_errors})))",
    )
