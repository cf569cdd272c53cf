"""Banded bit-parallel edit distance as a SQL expression, for a band of any width.

Follows Myers, "A fast bit-vector algorithm for approximate string matching" (1999). The dynamic
programming (DP) matrix is split into stripes of ``WORD_BITS`` rows. Two bit vectors hold the +1 and
-1 deltas of a stripe's column (``rises`` and ``falls`` in the SQL), and a few bitwise operations
advance them by one character. Each stripe only visits the columns within its band, and passes the
deltas of its last row to the next stripe, one machine word at a time.

A band that fits in a single word is processed row by row instead. This allows thin stripes, so most
stripes between two edits can be skipped.

All functions take and return SQL strings. Distances are Levenshtein distances over code points.
"""

# Leaves room for the carry bit of an addition in a signed 64-bit integer.
WORD_BITS = 62

_ALL_BITS_MASK = f"{(1 << WORD_BITS) - 1}L"
_HIGH_BIT_MASK = f"{1 << WORD_BITS - 1}L"
_BAND_GROWTH_FACTOR = 8
_ANCHOR_LENGTH = 6
_THIN_STRIPE_ROWS = 8
_FITS_ONE_WORD = f"widest + {_THIN_STRIPE_ROWS} <= {WORD_BITS}"
# Searching one text for every chunk of another is quadratic, so it only pays off up to this length.
_MAX_SEARCH_LENGTH = 4096


def bounded_edit_distance(left: str, right: str, limit: str) -> str:
    """Return SQL for the edit distance, capped at ``limit + 1``."""
    distance = f"IF({_FITS_ONE_WORD}, {_single_word_banded()}, {_banded('widest')})"
    return _with_trimmed_affixes(
        left, right, limit, f"least({distance}, allowed + 1)", "allowed + 1"
    )


def within_edits(left: str, right: str, limit: str) -> str:
    """Return a SQL predicate that checks whether the edit distance is at most ``limit``.

    Before computing a multi-word band, this tries an anchor-based alignment and then narrower
    bands. Each gives an upper bound on the distance, so texts that stay closely aligned are
    accepted in linear time, however wide a band the limit allows. A pair is only rejected by the
    full band, or when it has more missing chunks than allowed edits.
    """
    steps = f"sequence(int(log({_BAND_GROWTH_FACTOR}, widest / greatest(surplus, {WORD_BITS // 2}) + 1)), 0)"
    band = f"greatest(int(widest / pow({_BAND_GROWTH_FACTOR}, step)), surplus)"
    any_band_aligns = f"exists({steps}, step -> {_banded(band)} <= allowed)"
    num_missing_chunks = f"size(filter({_split_into_chunks('shorter', _ANCHOR_LENGTH)}, piece -> NOT contains(longer, piece)))"
    passes_prefilter = (
        f"(length(longer) > {_MAX_SEARCH_LENGTH} OR {num_missing_chunks} <= allowed)"
    )
    is_within_limit = f"""CASE
        WHEN {_FITS_ONE_WORD} THEN {_single_word_banded()} <= allowed
        WHEN {passes_prefilter} THEN IF({_along_pieces()} <= allowed, TRUE, {any_band_aligns})
        ELSE FALSE END"""
    return _with_trimmed_affixes(
        left, right, limit, f"length(longer) <= allowed OR {is_within_limit}", "FALSE"
    )


def _let(body: str, **bindings: str) -> str:
    """Bind names for use in later bindings and ``body``, evaluating each expression only once."""
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (same, none) -> same, {name} -> {body})"
    return body


def _with_trimmed_affixes(
    left: str, right: str, limit: str, body: str, if_too_long: str
) -> str:
    """Evaluate ``body`` on ``shorter`` and ``longer`` with the common prefix and suffix removed."""
    texts = f"array({left}, {right})"
    sorted_texts = f"IF(length({left}) <= length({right}), {texts}, reverse({texts}))"
    trimmed_result = _let(
        body,
        pair=sorted_texts,
        tails=f"transform({_strip_common_prefix('pair')}, text -> reverse(text))",
        cores=_strip_common_prefix("tails"),
        shorter="cores[0]",
        longer="cores[1]",
        widest="least(allowed, length(longer))",
    )
    length_diff = f"abs(length({left}) - length({right}))"
    return _let(
        f"IF(surplus > allowed, {if_too_long}, {trimmed_result})",
        allowed=limit,
        surplus=length_diff,
    )


def _strip_common_prefix(pair: str) -> str:
    """Strip the common prefix from two texts (shorter first), using binary search to find it."""
    first, second = (
        f"substr({pair}[{n}], common + 1, shiftleft(1, bit))" for n in (0, 1)
    )
    suffixes = (
        f"transform({pair}, text -> substr(text, least(common, length({pair}[0])) + 1))"
    )
    return f"""aggregate(
        sequence(int(log2(octet_length({pair}[0]) + 1)), 0), 0,
        (common, bit) -> IF({first} = {second}, common + shiftleft(1, bit), common),
        common -> {suffixes})"""


def _low_bits_mask(num_bits: str) -> str:
    return f"(shiftleft(1L, least(greatest({num_bits}, 0), {WORD_BITS})) - 1)"


def _v_shaped_row(min_column: str) -> str:
    """Build the deltas of a row that decreases up to ``min_column`` and increases after it."""
    negative_deltas = _low_bits_mask(f"{min_column} - {WORD_BITS} * word")
    return f"transform(words, word -> struct({_ALL_BITS_MASK} ^ {negative_deltas} AS up, {negative_deltas} AS down))"


def _split_into_chunks(text: str, width: int = WORD_BITS) -> str:
    return f"regexp_extract_all({text}, '(?s).{{1,{width}}}', 0)"


def _along_pieces() -> str:
    """Compute the cost of a greedy anchor-based alignment.

    Each chunk of the shorter text is anchored at its next occurrence in the longer one. Chunks with
    no nearby match form a gap, which is aligned with the skipped text, so the work scales with the
    number of edits. The result is an arbitrary value above ``allowed`` if the cost exceeds the
    limit or a gap grows too long.
    """
    lookahead = f"string(substring(bytes, walked.place, octet_length(walked.gap) + {WORD_BITS}))"
    anchored_state = _let(
        f"""struct(walked.place + octet_length(passed) + octet_length(piece) AS place, '' AS gap,
                   walked.edits + {_single_stripe_distance("walked.gap", "passed")} AS edits)""",
        passed=f"substring_index({lookahead}, piece, 1)",
    )
    cost = f"""aggregate(
        {_split_into_chunks("shorter", _ANCHOR_LENGTH)}, struct(1 AS place, '' AS gap, 0L AS edits),
        (walked, piece) -> CASE
            WHEN walked.edits > allowed THEN walked
            WHEN length(piece) = {_ANCHOR_LENGTH} AND contains({lookahead}, piece) THEN {anchored_state}
            WHEN length(walked.gap) + {_ANCHOR_LENGTH} > {WORD_BITS} THEN
                struct(walked.place, walked.gap, allowed + 1L AS edits)
            ELSE struct(walked.place, walked.gap || piece AS gap, walked.edits) END,
        walked -> walked.edits + IF(
            walked.edits > allowed, 0,
            {_single_stripe_distance("walked.gap", "string(substring(bytes, walked.place))")}))"""
    return _let(cost, bytes="binary(longer)")


def _single_stripe_distance(pattern: str, text: str) -> str:
    """Compute the distance between ``pattern`` (at most ``WORD_BITS`` characters) and any text."""
    next_state = _advance_deltas("masks[instr(rows, letter)]")
    pattern_mask = _low_bits_mask("length(rows)")
    last_cell = f"""aggregate(
        split({text}, ''), struct({_ALL_BITS_MASK} AS rises, 0L AS falls), (at, letter) -> {next_state},
        at -> length({text}) + bit_count(at.rises & {pattern_mask}) - bit_count(at.falls & {pattern_mask}))"""
    distance = _let(last_cell, rows=pattern, masks=_match_masks())
    return f"IF({pattern} = '' OR {text} = '', length({pattern}) + length({text}), {distance})"


def _advance_deltas(equal: str) -> str:
    """Advance the delta vectors by one character, with a +1 delta carried into the lowest bit."""
    return _let(
        f"""struct((shiftleft(level & at.rises, 1) | ~(level | shiftleft(grows, 1) | 1)) & {_ALL_BITS_MASK},
                   (shiftleft(grows, 1) | 1) & level)""",
        **_next_column_deltas(equal),
    )


def _single_word_banded() -> str:
    """Compute ``_banded`` for the ``widest`` band when it fits in a single word.

    The bit vectors run along rows, and each stripe has ``_THIN_STRIPE_ROWS`` rows. The texts are
    also encoded as UTF-32, so any position can be accessed without a scan.
    """
    stripe_bytes = 4 * _THIN_STRIPE_ROWS
    can_skip_stripe = f"""
        above.rises + above.falls = {_ALL_BITS_MASK} AND (above.falls & (above.falls + 1)) = 0
        AND substring(row_codes, 4 * top + 1, {stripe_bytes})
            = substring(column_codes, 4 * (top + bit_count(above.falls)) + 1, {stripe_bytes})"""
    # Searching for a nonexistent occurrence sets the bit just past the end of the window.
    match_mask = """aggregate(
        sequence(1, greatest(octet_length(window) - octet_length(replace(window, letter)), 1)), 0L,
        (bits, n) -> bits | shiftleft(1L, length(substring_index(window, letter, n))))"""
    corner, edits = (
        f"above.corner + {_THIN_STRIPE_ROWS} + bit_count(at.rises & {mask}) - bit_count(at.falls & {mask})"
        for mask in (_low_bits_mask(str(_THIN_STRIPE_ROWS)), "to_diagonal")
    )
    next_state = _let(
        f"""aggregate(
            split(substr(rows, top + 1, {_THIN_STRIPE_ROWS}), ''),
            struct(above.rises AS rises, above.falls AS falls), (at, letter) -> {_advance_deltas(match_mask)},
            at -> struct({corner} AS corner, {edits} AS edits,
                         shiftright(at.rises | ~visited, {_THIN_STRIPE_ROWS}) & {_ALL_BITS_MASK} AS rises,
                         shiftright(at.falls & visited, {_THIN_STRIPE_ROWS}) AS falls))""",
        window="substr(columns, top + 1, span)",
    )
    negative_deltas = _low_bits_mask("lead")
    distance = f"""aggregate(
        sequence(0, length(shorter), {_THIN_STRIPE_ROWS}),
        struct(lead AS corner, surplus AS edits, {_ALL_BITS_MASK} ^ {negative_deltas} AS rises, {negative_deltas} AS falls),
        (above, top) -> IF(above.edits > allowed OR {can_skip_stripe}, above, {next_state})).edits"""
    return _let(
        distance,
        lead="int((widest - surplus) DIV 2)",
        span=f"{_THIN_STRIPE_ROWS} + 2 * lead + surplus",
        visited=_low_bits_mask("span"),
        to_diagonal=_low_bits_mask("span - lead"),
        padding=f"space({_THIN_STRIPE_ROWS} - length(shorter) % {_THIN_STRIPE_ROWS})",
        rows="shorter || padding",
        columns="space(lead) || longer || padding",
        row_codes="encode(rows, 'UTF-32')",
        column_codes="encode(columns, 'UTF-32')",
    )


def _banded(band: str) -> str:
    """Compute the minimum alignment cost within a band, or any value above ``allowed`` if over it.

    Both texts are padded equally to a whole number of stripes. Prepending ``lead`` columns to the
    longer text avoids special-casing the first stripe. Values never decrease along the diagonal
    through the last cell of the matrix, so the computation stops once it exceeds the limit. A
    stripe is a no-op, and is skipped, if the previous row is V-shaped and the texts match along
    the entire diagonal through that row's minimum.
    """
    chunk_index = f"stripe + low DIV {WORD_BITS}"
    diagonal_text = f"substr(concat_ws('', slice(columns, int({chunk_index}) + 1, 2)), low % {WORD_BITS} + 1, {WORD_BITS})"
    can_skip_stripe = f"""aggregate(
        above.edge, 0, (low, bits) -> low + bit_count(bits.down),
        low -> stripes[stripe] = {diagonal_text} AND above.edge = {_v_shaped_row("low")})"""
    diagonal_mask = _low_bits_mask(f"lead + surplus - {WORD_BITS} * (word - 1)")
    net_delta = f"bit_count(edge[word].up & {diagonal_mask}) - bit_count(edge[word].down & {diagonal_mask})"
    next_state = f"""struct(
        above.corner + {WORD_BITS} + bit_count(edge[0].up) - bit_count(edge[0].down) AS corner,
        aggregate(words, above.corner + {WORD_BITS}, (sum, word) -> sum + {net_delta}) AS edits,
        array_append(slice(edge, 2, size(edge)), struct({_ALL_BITS_MASK} AS up, 0L AS down)) AS edge)"""
    distance = f"""aggregate(
        sequence(0, size(stripes) - 1),
        struct(lead AS corner, surplus AS edits, {_v_shaped_row("lead")} AS edge),
        (above, stripe) ->
            IF(above.edits > allowed OR {can_skip_stripe}, above, {_let(next_state, edge=_last_row_deltas())}),
        above -> above.edits)"""
    return _let(
        distance,
        lead=f"int(({band} - surplus) DIV 2)",
        span=f"{WORD_BITS} + 2 * lead + surplus",
        words=f"sequence(0, int((span - 1) DIV {WORD_BITS}))",
        padding=f"{WORD_BITS} - length(shorter) % {WORD_BITS}",
        stripes=_split_into_chunks("shorter || space(padding)"),
        columns=_split_into_chunks("space(lead) || longer || space(padding + lead)"),
    )


def _match_masks() -> str:
    """Build a position bitmask for each character in ``rows``, indexed by its first occurrence.

    Index 0 holds an empty mask for characters that don't occur.
    """
    next_position = "locate(letter, rows, 1 + found.place)"
    occurrence_mask = f"""aggregate(
        sequence(length(replace(rows, letter)), length(rows) - 1),
        struct(n + 1 AS place, 0L AS bits),
        (found, none) -> struct({next_position}, found.bits | shiftleft(1L, found.place - 1))).bits"""
    mask_if_first = f"IF(instr(rows, letter) > n, {occurrence_mask}, 0L)"
    return (
        f"array_prepend(transform(split(rows, ''), (letter, n) -> {mask_if_first}), 0L)"
    )


def _next_column_deltas(equal: str) -> dict[str, str]:
    """Return bindings for the next column's zero diagonal deltas and +1 horizontal deltas.

    They are bound as ``level`` and ``grows``, respectively.
    """
    return {
        "equal": equal,
        "level": "(((equal & at.rises) + at.rises) ^ at.rises) | equal | at.falls",
        "grows": "at.falls | ~(level | at.rises)",
    }


def _last_row_deltas() -> str:
    """Compute the deltas of the last row of a ``stripe`` from the previous stripe's ``edge``."""
    next_state = _let(
        f"""struct(
            (shiftleft(level & at.rises, 1) | (at.down & 1)
                | ~(level | shiftleft(grows, 1) | (at.up & 1))) & {_ALL_BITS_MASK},
            (shiftleft(grows, 1) | (at.up & 1)) & level,
            shiftright(at.up, 1) | (grows & {_HIGH_BIT_MASK}),
            shiftright(at.down, 1) | (level & at.rises & {_HIGH_BIT_MASK}))""",
        **_next_column_deltas("masks[instr(rows, letter)] | (at.down & 1)"),
    )
    # Treat all deltas beyond the band as +1.
    num_unvisited = f"greatest({WORD_BITS} * (word + 1) - span, 0)"
    output_deltas = f"""struct(
        shiftright(at.up | ~{_ALL_BITS_MASK}, {num_unvisited}) & {_ALL_BITS_MASK} AS up,
        shiftright(at.down, {num_unvisited}) AS down)"""
    word_step = f"""aggregate(
        split(substr(columns[stripe + word], 1, span - {WORD_BITS} * word), ''),
        struct(so_far.rises AS rises, so_far.falls AS falls,
               above.edge[word].up AS up, above.edge[word].down AS down),
        (at, letter) -> {next_state},
        at -> struct(at.rises, at.falls, array_append(so_far.edge, {output_deltas})))"""
    first_column = f"struct({_ALL_BITS_MASK} AS rises, 0L AS falls, slice(above.edge, 1, 0) AS edge)"
    return _let(
        f"aggregate(words, {first_column}, (so_far, word) -> {word_step}).edge",
        rows="stripes[stripe]",
        masks=_match_masks(),
    )
