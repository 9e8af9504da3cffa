"""Prefix root-relative URLs in JavaScript with the base path a proxy serves it under.

A literal is rewritten only if it is recognized as the start of a URL: it is imported, passed to a request or
navigation call, or assigned to a variable or property whose usage or name indicates a URL. Other paths may be compared,
concatenated or intended for an external host, so rewriting them could break the script. Regular expressions cannot
parse arbitrarily nested template literals, so a lightweight Python scanner is used. It runs only on content in which
a slash follows a quote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arrays import let
from vitrine.functions.urls import strip_trailing_slashes
from vitrine.operators.arrow_arrays import apply_in_chunks
from vitrine.session import ship_package

# Words in an identifier indicating that a function takes a URL, or that a variable or property holds one.
REQUEST_KEYWORDS = frozenset(
    "ajax assign axios delete download fetch get go goto head import load navigate open patch post prefetch preload "
    "put redirect register request require send socket source upload url visit worker".split()
)
URL_KEYWORDS = frozenset(
    "action api endpoint endpoints href icon image link location logo pathname poster redirect src uri url urls".split()
)

_TAG_ATTRIBUTES = r"""(?:"[^"]*+"|'[^']*+'|[^>])*+"""
# Match HTML comments and raw text elements only to skip any script tags inside them.
_ELEMENT = re.compile(
    rf"(?is)<!--.*?(?:-->|\Z)|<(script|style|textarea|title)(?=[\s>])({_TAG_ATTRIBUTES})>(.*?)(?:</\1(?=[\s/>])|\Z)"
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SCRIPT_TYPE = re.compile(
    r"(?i)|module|(?:text|application)/(?:x-)?(?:java|ecma)script"
)

_DELIMITER = re.compile(r"""["'`/()\[\]{}]""")
_COMMENT = re.compile(r"//[^\r\n]*+|/\*[\s\S]*?(?:\*/|\Z)")
_REGEX_LITERAL = re.compile(r"/(?:\\.|\[(?:\\.|[^\]\n])*+\]|[^/\n])++/")
_STRING_LITERAL = re.compile(
    r"""(?s)(["'])(?P<value>(?:\\\r?.|(?!\1)[^\n])*+)(?P<end>\1)?"""
)
_TEMPLATE_PART = re.compile(
    r"(?s)[`}](?P<value>(?:\\.|\$(?!\{)|[^`$])*+)(?P<end>`|\$\{)?"
)

_PATH = re.compile(r"/(?:[\w.~%@$?#-][^\s<>]*)?")
# The patterns below match the code preceding the scan position, truncated to this many characters.
_CONTEXT_CHARS = 60
_KEYWORD = (
    r"(?<![\w$.])(?:return|typeof|case|in|of|do|else|void|delete|throw|yield|await)"
)
_ENDS_IN_VALUE = re.compile(rf"(?s)(?!.*{_KEYWORD}\Z).*(?:[\w$)\]\"]|\+\+|--)")
_CONDITION = re.compile(r"(?<![\w$.])(?:if|while|for)\Z")
_CONCAT_OR_COMPARISON = re.compile(r"(?:\+=?|[=!<>]=|<|(?<!=)>|\bcase)\Z")
_IMPORT_KEYWORD = re.compile(r"(?<![\w$.])(?:import|from)\Z")
_CALLEE = re.compile(rf"(?<![\w$.])(?!{_KEYWORD}\Z)[\w$.]++\Z")
_NAVIGATION = re.compile(r"(?:location|history|router)\.(?:push|replace)(?:State)?\Z")
# A variable assignment or object key, optionally followed by conditions that select the current value.
_ASSIGNMENT = re.compile(
    r"(?:((?:\.|(?<![\w$]))[\w$]++)\s*=(?![=>])|[{,]\s*([\w$]++)\s*:)(?:[^;,{}\[(\n]*(?:[?:]|\|\||&&))?\Z"
)

_NEXT_TOKEN = re.compile(
    rf"(?:\s|{_COMMENT.pattern})*+(?:(?P<test>[=!]=|[<>]|in\b)|(?P<colon>:)|(?P<member>\.)|)"
)
_FOREIGN_BASE = re.compile(
    r"\s*+,\s*+(?!(?:\w+\.)?location\b|document\.baseURI|import\.meta\.url|\))"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LEADING_VARIABLE = re.compile(
    r"(?<![\w$.])([\w$.]++)\s*+([(=])(?=\s*+(?:`\$\{)?([\w$]++))"
)
_APPENDED_VARIABLE = re.compile(r"(?:\+=?\s*+|(?<!`)\$\{)([\w$]++)")


def rebase_scripts(content: Column, base_path: Column, is_page: Column) -> Column:
    """Rebase URLs in a script or a page's inline scripts, returning ``struct(content, n_rewritten)``.

    The rewrite only inserts the base path and is idempotent. Null content stays null, with a count of 0.
    """
    ship_package(SparkSession.active())
    base = strip_trailing_slashes(base_path)
    content_to_scan = F.when((base != "") & content.rlike("[\"'`]/"), content)
    rewrite_udf = F.arrow_udf(
        _rewrite_all, "struct<content: string, n_rewritten: bigint>"
    )
    rewritten = rewrite_udf(content_to_scan, base, is_page)
    return let(
        rewritten,
        lambda result: result.withField(
            "content", F.coalesce(result["content"], content)
        ),
    )


def _rewrite_all(contents: pa.Array, bases: pa.Array, are_pages: pa.Array) -> pa.Array:
    return apply_in_chunks(_rewrite_batch, contents, bases, are_pages)


def _rewrite_batch(
    contents: pa.Array, bases: pa.Array, are_pages: pa.Array
) -> pa.Array:
    results = map(
        _rewrite_content, contents.to_pylist(), bases.to_pylist(), are_pages.to_pylist()
    )
    return pa.array(
        results, pa.struct({"content": pa.string(), "n_rewritten": pa.int64()})
    )


def _rewrite_content(
    content: str | None, base: str, is_page: bool
) -> tuple[str | None, int]:
    if content is None:
        return None, 0
    offsets = [
        script_start + pos
        for script_start, code in (
            _find_inline_scripts(content) if is_page else [(0, content)]
        )
        for pos, url in _find_url_literals(code)
        if not f"{url}/".startswith((f"{base}/", f"{base}?", f"{base}#", base + "${"))
    ]
    return base.join(
        content[start:end] for start, end in zip([0, *offsets], [*offsets, None])
    ), len(offsets)


def _find_inline_scripts(html: str) -> Iterator[tuple[int, str]]:
    for element in _ELEMENT.finditer(html):
        if (element[1] or "").lower() == "script":
            types = (
                value
                for name, value in _ATTRIBUTE.findall(element[2])
                if name.lower() == "type"
            )
            if _SCRIPT_TYPE.fullmatch(next(types, "").strip("\"' ")):
                yield element.start(3), element[3]


class _OpenBracket(NamedTuple):
    """An open bracket, the code preceding it, and the number of URLs found before it."""

    opener: str
    before: str
    n_found: int = 0


@dataclass(frozen=True)
class _VariableUsage:
    """Variable usage across a script, ignoring scope."""

    code: str

    def holds_address(self, name: str) -> bool:
        return (
            _contains_keyword(name, URL_KEYWORDS) or name in self._starting
        ) and name not in self._continuing

    @cached_property
    def _starting(self) -> set[str]:
        usages = set(_LEADING_VARIABLE.findall(self.code))
        return {
            name
            for target, op, name in usages
            if (
                _is_request(target)
                if op == "("
                else _contains_keyword(target, URL_KEYWORDS)
            )
        }

    @cached_property
    def _continuing(self) -> set[str]:
        return set(_APPENDED_VARIABLE.findall(self.code))


def _find_url_literals(code: str) -> list[tuple[int, str]]:
    """Return the offset and text of each literal that starts a URL."""
    pos = 0
    context = ""
    brackets = [_OpenBracket("", "")]
    variables = _VariableUsage(code)
    urls = []
    while delimiter := _DELIMITER.search(code, pos):
        token, start = delimiter[0], delimiter.start()
        context = (context + code[pos:start]).rstrip()[-_CONTEXT_CHARS:]
        pos = delimiter.end()
        if token == "/" and (comment := _COMMENT.match(code, start)):
            token, pos = " ", comment.end()
        elif (
            token == "/"
            and not _ENDS_IN_VALUE.fullmatch(context)
            and (regex := _REGEX_LITERAL.match(code, start))
        ):
            token, pos = '"', regex.end()
        elif token in "([{":
            brackets.append(_OpenBracket(token, context, len(urls)))
        elif token in "\"'`" or (token, brackets[-1].opener) == ("}", "${"):
            literal = (_STRING_LITERAL if token in "\"'" else _TEMPLATE_PART).match(
                code, start
            )
            value = literal["value"] + "${" * (literal["end"] == "${")
            next_token = _NEXT_TOKEN.match(code, literal.end())
            is_key = next_token["colon"] and context.endswith(("{", ","))
            if token == "}":
                brackets.pop()
            elif (
                literal["end"]
                and _PATH.fullmatch(value)
                and not (next_token["test"] or is_key)
            ):
                is_external = brackets[-1].before.endswith(
                    " URL"
                ) and _FOREIGN_BASE.match(code, literal.end())
                if not is_external and _is_used_as_url(context, brackets, variables):
                    urls.append((pos, value))
            token = value if is_key and value.isidentifier() else '"'
            pos = literal.end()
            if literal["end"] == "${":
                # Treat an interpolation that follows other template content as string concatenation.
                brackets.append(
                    _OpenBracket("${", context if literal[0] == "`${" else "+")
                )
                token = "{"
        elif token != "/" and len(brackets) > 1:
            closed_bracket = brackets.pop()
            if token == "]" and _NEXT_TOKEN.match(code, pos)["member"]:
                # Discard matches in an array that is searched or joined, as its elements are not used directly.
                del urls[closed_bracket.n_found :]
            elif _CONDITION.search(closed_bracket.before):
                token = ";"
        context += token
    return urls


def _is_used_as_url(
    context: str, brackets: Sequence[_OpenBracket], variables: _VariableUsage
) -> bool:
    """Return whether a value is first used as a URL, walking out through arrays, conditionals and parentheses."""
    for bracket in reversed(brackets):
        if _CONCAT_OR_COMPARISON.search(context):
            return False
        if _IMPORT_KEYWORD.search(context):
            return True
        if assignment := _ASSIGNMENT.search(context):
            return variables.holds_address(assignment[1] or f".{assignment[2]}")
        if bracket.opener == "(" and (callee := _CALLEE.search(bracket.before)):
            return _is_request(callee[0])
        if bracket.opener == "{" or (
            bracket.opener != "${" and _ENDS_IN_VALUE.fullmatch(bracket.before)
        ):
            return False
        context = bracket.before
    return False


def _is_request(callee: str) -> bool:
    return _contains_keyword(callee, REQUEST_KEYWORDS) or bool(
        _NAVIGATION.search(callee)
    )


def _contains_keyword(name: str, keywords: frozenset[str]) -> bool:
    return any(
        word.lower() in keywords for word in _WORD.findall(name.rpartition(".")[2])
    )
