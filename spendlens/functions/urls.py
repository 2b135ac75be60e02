"""Column expressions for parsing and resolving URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, regexp_substr, split, substring_index

# Captures scheme, authority, path, query and fragment (RFC 3986, appendix B), each including its delimiter,
# so that a missing component is empty and concatenating the components reproduces the URL.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_URL_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")

# A financial year label such as 24_25.
YEAR_LABEL_PATTERN = "[0-9]{2}_[0-9]{2}"


def split_url(url: str) -> Column:
    """Split a column of absolute or relative URLs into a struct of their five components."""
    fields = (
        f"regexp_extract({url}, r'{_URL_PATTERN}', {group}) as {name}"
        for group, name in enumerate(_URL_COMPONENTS, start=1)
    )
    return expr(f"struct({', '.join(fields)})")


def _remove_dot_segments_sql(path: str) -> str:
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = rf"split(regexp_replace({path}, r'(/\.\.?)\z', '$1/'), '/')"
    return f"""
        array_join(aggregate({segments}, cast(array() as array<string>), (kept, segment) -> case segment
            when '.' then kept
            when '..' then slice(kept, 1, greatest(size(kept) - 1, 1))
            else array_append(kept, segment)
        end), '/')"""


def resolve_url(base: str, link: str) -> Column:
    """Resolve a link against a base URL per RFC 3986 section 5.2. Both arguments name `split_url` struct columns."""
    base_directory = rf"""
        if({base}.authority != '' and {base}.path = '', '/', regexp_extract({base}.path, r'(?s)\A.*/', 0))"""
    has_origin = f"({link}.scheme != '' or {link}.authority != '')"
    is_same_document = f"(not {has_origin} and {link}.path = '')"
    merged_path = f"concat(if({has_origin} or startswith({link}.path, '/'), '', {base_directory}), {link}.path)"
    return expr(f"""
        concat(
            if({link}.scheme != '', {link}.scheme, {base}.scheme),
            if({has_origin}, {link}.authority, {base}.authority),
            if({is_same_document}, {base}.path, {_remove_dot_segments_sql(merged_path)}),
            if({is_same_document} and {link}.query = '', {base}.query, {link}.query),
            {link}.fragment
        )""")


def _form_decode_sql(text: str) -> str:
    """Build SQL that decodes percent escapes and plus signs, preserving percent signs that are not valid escapes."""
    return f"url_decode(regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25'))"


def extract_query_parameter(url: str, name: str) -> Column:
    """Extract and decode the first non-empty value of a query parameter from a URL column; null if there is none."""
    pairs = f"transform(split(regexp_extract({url}, '^[^?#]*[?]([^#]*)'), '&'), pair -> split(pair, '=', 2))"
    matching_pairs = f"filter({pairs}, pair -> get(pair, 1) != '' and {_form_decode_sql('pair[0]')} = '{name}')"
    return expr(_form_decode_sql(f"get(get({matching_pairs}, 0), 1)"))


def extract_authority(url: Column | str) -> Column:
    """Extract the text between the first '://' and the next slash; null if the URL has no '://'."""
    return substring_index(get(split(url, "://", 2), 1), "/", 1)


def extract_year_from_url(url: Column | str) -> Column:
    """Extract the first year label that directly follows 'year='; null if there is none."""
    return regexp_substr(url, lit(f"(?<=year=){YEAR_LABEL_PATTERN}"))


def extract_year_from_path(path: Column | str) -> Column:
    """Extract the first year label from a file path, including its directories; null if there is none."""
    return regexp_substr(path, lit(YEAR_LABEL_PATTERN))
