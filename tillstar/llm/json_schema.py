"""Validate a column of JSON values against a column of JSON Schemas."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    get,
    json_object_keys,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_replace,
    rint,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from tillstar.llm.expressions import indices, let

# Constraints that are reported as unchecked instead of evaluated. A single pattern that Java cannot
# compile would fail the whole Spark job.
_UNSUPPORTED_KEYWORDS = (
    """$dynamicRef $recursiveRef additionalItems contains dependencies dependentRequired
    dependentSchemas format if maxProperties minProperties multipleOf pattern patternProperties
    propertyNames unevaluatedItems unevaluatedProperties uniqueItems""".split()
)
_COMBINATORS = ("anyOf", "oneOf", "not")
# Most schemas use none of these keywords, so the per-node checks for them can be skipped.
_COMPLEX_KEYWORD_PATTERN = '"({})":'.format(
    "|".join(map(re.escape, ["$ref", "allOf", *_COMBINATORS, *_UNSUPPORTED_KEYWORDS]))
)
_FINDINGS_TYPE = "array<struct<branch: string, text: string, is_sure: boolean>>"
_PENDING_COMBINATORS_TYPE = (
    "array<struct<id: string, branch: string, path: string, name: string, size: int>>"
)


def schema_violations(value: Column, schema: Column) -> Column:
    """Validate a VARIANT value against a VARIANT schema and return sorted violation messages.

    Messages have the form ``$.filter.year: type``, and schemas may be nested to any depth.
    The supported keywords are ``type``, ``enum``, ``const``, ``minimum``, ``maximum``
    and their exclusive forms, ``minLength``, ``maxLength``, ``minItems``, ``maxItems``,
    ``required``, ``properties``, ``additionalProperties``, ``items``, ``prefixItems``, ``allOf``,
    ``anyOf``, ``oneOf``, ``not`` and local ``$ref``. Any other constraint on a value produces a
    message such as ``$.code: unchecked: pattern``.

    The value is traversed breadth-first. Findings are tracked separately for each ``branch`` of a
    combinator, and the combinators are then evaluated from innermost to outermost.
    """

    def traverse(root: Column, schema_json: Column, is_simple: Column) -> Column:
        def visit_level(state: Column, _: Column) -> Column:
            def flat_map(func: Callable[..., Column]) -> Column:
                return flatten(transform(state["level"], func))

            def flat_map_if_complex(func: Callable[..., Column]) -> Column:
                return when(~is_simple, flat_map(func)).otherwise(array())

            def make_id_prefix(index: Column) -> Column:
                return format_string("%d-%d", F.size(state["choices"]), index)

            subschema_nodes = flat_map_if_complex(
                lambda node, i: _expand_subschemas(node, make_id_prefix(i), root)
            )
            next_level = concat(flat_map(_get_child_nodes), subschema_nodes)
            unchecked = flat_map_if_complex(
                lambda node: _find_unchecked_keywords(node, root)
            )
            findings = concat(flat_map(_validate_node), unchecked)
            combinators = flat_map_if_complex(
                lambda node, i: _get_combinators(node, make_id_prefix(i))
            )
            next_state = _make_state(
                next_level,
                concat(state.found, findings),
                concat(combinators, state.choices),
            )
            return when(F.size(state["level"]) > 0, next_state).otherwise(state)

        # A $ref may re-traverse the whole schema at each nesting level of the value.
        max_depth = when(
            schema_json.contains('"$ref"'), regexp_count(to_json(value), lit(r"[{\[]"))
        )
        max_levels = (regexp_count(schema_json, lit(r"\{")) + 1) * (
            coalesce(max_depth, lit(0)) + 1
        )
        root_level = array(_make_node(lit("$"), value, root, lit("")))
        initial_state = _make_state(
            root_level,
            array().cast(_FINDINGS_TYPE),
            array().cast(_PENDING_COMBINATORS_TYPE),
        )
        return aggregate(indices(max_levels), initial_state, visit_level, finalize)

    def finalize(state: Column) -> Column:
        findings = aggregate(state["choices"], state["found"], _evaluate_combinator)
        return sort_array(
            array_distinct(F.filter(findings, lambda x: x.branch == "")["text"])
        )

    def validate(root: Column, schema_json: Column) -> Column:
        return let(
            ~schema_json.rlike(_COMPLEX_KEYWORD_PATTERN),
            lambda is_simple: traverse(root, schema_json, is_simple),
        )

    return let(
        schema,
        lambda root: let(
            to_json(root), lambda schema_json: validate(root, schema_json)
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _make_state(level: Column, found: Column, combinators: Column) -> Column:
    return _named_struct(level=level, found=found, choices=combinators)


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    branch: Column,
    visited_refs: Column | None = None,
) -> Column:
    """Pair a value with a schema. ``visited_refs`` lists references already resolved for the value."""
    visited_refs = (
        array().cast("array<string>") if visited_refs is None else visited_refs
    )
    return _named_struct(
        path=path, value=value, schema=schema, branch=branch, followed=visited_refs
    )


def _make_finding(node: Column, *message_parts: Column, is_sure: bool = True) -> Column:
    message = concat(node["path"], *message_parts)
    return _named_struct(branch=node["branch"], text=message, is_sure=lit(is_sure))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _members(node: Column) -> Column:
    return try_variant_get(node["value"], "$", "map<string, variant>")


def _get_array_items(node: Column) -> Column:
    return try_variant_get(node["value"], "$", "array<variant>")


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object member or array item that has a subschema."""

    def make_member_node(entry: Column) -> Column:
        declared = try_element_at(
            _get_keyword(node, "properties", "map<string, variant>"), entry.key
        )
        is_additional = _get_keyword(node, "patternProperties", "variant").isNull()
        additional = when(
            is_additional, _get_keyword(node, "additionalProperties", "variant")
        )
        path = concat(node["path"], lit("."), entry.key)
        return _make_node(
            path, entry.value, coalesce(declared, additional), node["branch"]
        )

    def make_item_node(value: Column, index: Column) -> Column:
        path = format_string("%s[%d]", node["path"], index)
        tuple_schemas = (
            _get_keyword(node, name, "array<variant>")
            for name in ("prefixItems", "items")
        )
        schema = coalesce(
            get(coalesce(*tuple_schemas), index), _get_keyword(node, "items", "variant")
        )
        return _make_node(path, value, schema, node["branch"])

    members = transform(map_entries(_members(node)), make_member_node)
    children = coalesce(
        members, transform(_get_array_items(node), make_item_node), array()
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _resolve_ref(node: Column, root: Column) -> Column:
    """Return the ``$ref`` target, or null if the reference is external, dangling or circular."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        name = regexp_replace(regexp_replace(segment, "~1", "/"), "~0", "~")
        member = try_element_at(
            try_variant_get(schema, "$", "map<string, variant>"), name
        )
        item = get(
            try_variant_get(schema, "$", "array<variant>"), segment.try_cast("int")
        )
        return coalesce(member, item)

    pointer = _get_keyword(node, "$ref", "string")
    segments = split(pointer, "/")
    should_resolve = (segments[0] == "#") & ~array_contains(node["followed"], pointer)
    return when(
        should_resolve,
        aggregate(F.slice(segments, 2, F.size(segments)), root, resolve_segment),
    )


def _get_subschemas(node: Column, name: str) -> Column:
    if name == "not":
        negated = _get_keyword(node, name, "variant")
        return when(negated.isNotNull(), array(negated))
    return _get_keyword(node, name, "array<variant>")


def _expand_subschemas(node: Column, id_prefix: Column, root: Column) -> Column:
    """Return a node with the same value for each ``$ref``, ``allOf`` or combinator subschema."""

    def expand_keyword(name: str) -> Column:
        def make_subschema_node(schema: Column, index: Column) -> Column:
            new_branch = format_string(f"%s{name}/%d", id_prefix, index)
            branch = new_branch if name in _COMBINATORS else node["branch"]
            return _make_node(
                node["path"], node["value"], schema, branch, node["followed"]
            )

        return coalesce(
            transform(_get_subschemas(node, name), make_subschema_node), array()
        )

    def make_ref_node(schema: Column) -> Column:
        visited_refs = concat(
            node["followed"], array(_get_keyword(node, "$ref", "string"))
        )
        return _make_node(
            node["path"], node["value"], schema, node["branch"], visited_refs
        )

    targets = F.filter(
        array(_resolve_ref(node, root)), lambda schema: schema.isNotNull()
    )
    return concat(
        transform(targets, make_ref_node),
        *map(expand_keyword, ("allOf", *_COMBINATORS)),
    )


def _get_combinators(node: Column, id_prefix: Column) -> Column:
    def make_combinator(name: str) -> Column:
        location = {
            "id": concat(id_prefix, lit(name)),
            "branch": node["branch"],
            "path": node["path"],
        }
        size = array_size(_get_subschemas(node, name))
        return when(
            size.isNotNull(), _named_struct(**location, name=lit(name), size=size)
        )

    return F.filter(array(*map(make_combinator, _COMBINATORS)), lambda x: x.isNotNull())


def _evaluate_combinator(found: Column, choice: Column) -> Column:
    """Append a violation if the combinator fails; otherwise propagate its unchecked findings."""
    branch_findings = F.filter(
        found, lambda x: substring_index(x.branch, "/", 1) == choice["id"]
    )
    min_matches, max_matches = (
        choice["size"] - F.size(array_distinct(findings["branch"]))
        for findings in (
            branch_findings,
            F.filter(branch_findings, lambda x: x.is_sure),
        )
    )
    is_violated = when(choice["name"] == "not", min_matches > 0).otherwise(
        (max_matches == 0) | (choice["name"] == "oneOf") & (min_matches > 1)
    )
    violation = when(
        is_violated, array(_make_finding(choice, lit(": "), choice["name"]))
    )
    unchecked = F.filter(branch_findings, lambda x: ~x.is_sure)
    propagated = transform(unchecked, lambda x: x.withField("branch", choice["branch"]))
    return concat(found, violation.otherwise(propagated))


def _find_unchecked_keywords(node: Column, root: Column) -> Column:
    keywords = coalesce(json_object_keys(to_json(node["schema"])), array())
    is_unresolved = _resolve_ref(node, root).isNull()
    unchecked = F.filter(
        keywords,
        lambda name: name.isin(_UNSUPPORTED_KEYWORDS)
        | (name == "$ref") & is_unresolved,
    )
    label = lit(": unchecked: ")
    return transform(
        unchecked, lambda name: _make_finding(node, label, name, is_sure=False)
    )


def _exclusive_bound(node: Column, keyword: str) -> Column:
    """Return the exclusive bound. Older drafts use ``true`` to make the regular bound exclusive."""
    exclusive = _get_keyword(node, f"exclusive{keyword.title()}", "string")
    bound = _get_keyword(node, keyword, "double")
    return when(exclusive == "true", bound).otherwise(exclusive.try_cast("double"))


def _validate_node(node: Column) -> Column:
    """Return violations for the node's own value, without recursing into its members or items."""

    def check_constraints(value_json: Column) -> Column:
        first_char = left(value_json, lit(1))
        number = when(first_char.rlike("[-0-9]"), value_json.try_cast("double"))
        length = when(first_char == '"', F.length(node["value"].cast("string")))
        type_checks = {
            "object": first_char == "{",
            "array": first_char == "[",
            "string": first_char == '"',
            "boolean": first_char.isin("t", "f"),
            "null": first_char == "n",
            "number": number.isNotNull(),
            "integer": number == rint(number),
        }
        actual_types = array_compact(
            array(*(when(matches, name) for name, matches in type_checks.items()))
        )
        allowed_types = coalesce(
            _get_keyword(node, "type", "array<string>"),
            array(_get_keyword(node, "type", "string")),
        )
        enum_values = transform(
            _get_keyword(node, "enum", "array<variant>"), lambda v: to_json(v)
        )
        violations = {
            "not allowed": to_json(node["schema"]) == "false",
            "type": ~arrays_overlap(allowed_types, actual_types),
            "enum": ~array_contains(enum_values, value_json),
            "const": to_json(_get_keyword(node, "const", "variant")) != value_json,
            "minimum": number < _get_keyword(node, "minimum", "double"),
            "maximum": number > _get_keyword(node, "maximum", "double"),
            "exclusiveMinimum": number <= _exclusive_bound(node, "minimum"),
            "exclusiveMaximum": number >= _exclusive_bound(node, "maximum"),
            "minLength": length < _get_keyword(node, "minLength", "long"),
            "maxLength": length > _get_keyword(node, "maxLength", "long"),
            "minItems": _get_keyword(node, "minItems", "long")
            > array_size(_get_array_items(node)),
            "maxItems": _get_keyword(node, "maxItems", "long")
            < array_size(_get_array_items(node)),
        }
        failed_checks = array_compact(
            array(*(when(failed, name) for name, failed in violations.items()))
        )
        return transform(
            failed_checks, lambda name: _make_finding(node, lit(": "), name)
        )

    required = _get_keyword(node, "required", "array<string>")
    missing = transform(
        array_except(required, map_keys(_members(node))),
        lambda name: _make_finding(node, lit("."), name, lit(": required")),
    )
    return concat(
        let(to_json(node["value"]), check_constraints), coalesce(missing, array())
    )
