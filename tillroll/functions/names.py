"""Rules for product, store and order type names."""

# File systems limit names to about 255 bytes, and Spark escapes some characters a second time.
_MAX_LABEL_LENGTH = 72
_EMPTY_LABEL = "(empty)"


def match_key(name: str) -> str:
    """Return the join key for lookups: the lowercased name, neither trimmed nor normalised."""
    return f"lower({name})"


def encode_folder_label(name: str) -> str:
    """Encode text as a folder name, escaping unsafe bytes: ``Gel/Al`` becomes ``Gel~2FAl``.

    Overlong labels are truncated and suffixed with a hash, so they cannot be decoded on their own.
    """
    # Escape a leading underscore so that Spark cannot read the value as its null partition marker.
    encoded = f"regexp_replace(url_encode({name}), '^_', '%5F')"
    escaped = f"translate({encoded}, '+%', ' ~')"
    return f"""CASE WHEN {name} = '' THEN '{_EMPTY_LABEL}'
                    WHEN length({escaped}) <= {_MAX_LABEL_LENGTH} THEN {escaped}
                    ELSE left({escaped}, 40) || '(' || sha2({name}, 256) || ')' END"""


def is_truncated(label: str) -> str:
    return f"length({label}) > {_MAX_LABEL_LENGTH}"


def decode_folder_label(label: str) -> str:
    """Decode a label from ``encode_folder_label``, returning null if it was truncated."""
    decoded = f"url_decode(replace({label}, '~', '%'))"
    return f"""CASE WHEN {label} = '{_EMPTY_LABEL}' THEN ''
                    WHEN NOT {is_truncated(label)} THEN {decoded} END"""
