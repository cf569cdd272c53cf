"""Find lines within a small edit distance of an earlier line, using a segment-partition join.

Follows Li, Deng, Wang and Feng, "Pass-Join" (2011). An edit changes at most one of a line's
disjoint segments, so a similar line contains at least one of any ``edits + 1`` segments unchanged,
near its original position.

Probing with the substring at every position would produce many times more data than the text.
Segments therefore start at word boundaries, and a line probes only at those boundaries. A line with
too few words is split into fixed-width segments and probes at every position, which matches both
kinds of segment. There are no false negatives.

Candidate pairs are never materialized. Segments and probes are semi-joined against each other,
lines that share a key form groups, and each line is verified against its groups until one matches.
Only a line's rarest segments are kept, so a common phrase does not create a group that grows with
the corpus. Lines generated from one template would form a single skewed group, so they are split
again into shorter segments.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.llm.corpus import Workspace
from skyledger.llm.edit_distance import bounded_edit_distance, within_edits
from skyledger.operators.frames import select_once, repartition_to_cores, union_all
from skyledger.operators.joins import KeyFilter, broadcast_if_small, lookup_join
from skyledger.operators.ordered import over_clause

# A task compares a line with about this many lines of one group, or fewer if they are long.
TILE_LINES = 256
# Groups with more lines than this are considered skewed, and their lines are re-segmented.
CROWD_LINES = 1024
# Probes are larger than their source text, so inputs above this size are shuffled in several
# passes, a few length classes at a time.
CHARACTERS_PER_PASS = 1 << 26

_LINE_WEIGHT = "least(greatest(length / 512, 1), 16)"
_SHORT_SEGMENT_WIDTH = 4
_MIN_GAIN_FACTOR = 4
_NUM_PARTS = 8
_CLASSES_PER_DOUBLING = 3
# A line this long could create a hot key by itself, so its probes are deduplicated before the join.
# Computing its exact distance from a pivot would also cost more than it can save.
_LONG_LINE_THRESHOLD = 4096
_COUNTED_CHARACTERS = 16
# Shorter keys are faster to shuffle and sort. Hash collisions only add candidates.
_KEY_BITS = 40
# Matched segments mostly share keys, so the Bloom filter can be sized for fewer entries.
_SEGMENTS_PER_BLOOM_WORD = 16
_USES_WORD_BOUNDARIES = "(at_words > edits)"
_IS_UTF8_START_BYTE = "(byte < X'80' OR byte >= X'C0')"
_UNMARKED_TEXT = r"replace(marked, '\n', ' ')"

# Lengths and positions are quantized to about 1/256 of the line length and packed in 16 bits each.
_QUANTIZATION_STEP = f"int(pow(2, class / {_CLASSES_PER_DOUBLING}) / 256) + 1"
# Length and position filters: shifting a substring requires edits before it, and the remaining
# length difference requires edits after it.
_PROBE_JOIN_CONDITION = """
    key = probe AND line != prober
    AND (spot & 65535) BETWEEN (reach & 65535) AND (shiftright(reach, 16) & 65535)
    AND shiftright(spot, 32) >= (shiftright(reach, 32) & 65535)
    AND (shiftright(spot, 16) & 65535) <= shiftright(reach, 48)"""


@dataclass(frozen=True)
class EditLimit:
    """Edit distance threshold for lines of at least ``min_length`` characters.

    The threshold is ``percent`` of the shorter line's length or ``edits``, whichever is greater.
    """

    edits: int
    percent: int
    min_length: int

    def __post_init__(self) -> None:
        if self.min_length <= 2 * self.edits:
            raise ValueError("min_length must be more than twice the edits")
        if not 0 <= self.percent < 100:
            raise ValueError("percent must be from 0 to 99")

    def at(self, length: int) -> int:
        return max(self.edits, length * self.percent // 100)

    def segment_width(self, length_class: int) -> int:
        """Return a width that gives every line indexed in the length class enough segments.

        The width leaves slack for aligning segments to word boundaries.
        """
        lower_bound = int(2 ** (length_class / _CLASSES_PER_DOUBLING)) - 1
        shortest = max(lower_bound - self.at(lower_bound), self.min_length)
        max_width = min(
            (n + 1) // (self.at(n) + 1) for n in range(shortest, shortest + 200)
        )
        return min(
            max_width, max(round(0.68 * max_width), 10), 100 // max(self.percent, 3)
        )


def find_near_duplicate_lines(
    work: Workspace, lines: DataFrame, limit: EditLimit
) -> DataFrame:
    """Return the ``place`` of each ``line`` that is within the edit limit of an earlier line."""
    with Workspace(lines.sparkSession) as search_work:
        members = work.keep(_find_candidate_lines(search_work, lines, limit))
    return _verified(work, members)


def _find_candidate_lines(
    work: Workspace, lines: DataFrame, limit: EditLimit
) -> DataFrame:
    """Return candidate lines with their ``groups``. Similar lines share at least one group."""
    entries = work.keep(_assign_length_classes(lines, limit), "part")
    total_chars = entries.agg(F.expr("coalesce(sum(length), 0)")).first()[0]
    num_passes = min(total_chars // CHARACTERS_PER_PASS + 1, _NUM_PARTS)
    parts = (entries.filter(f"part % {num_passes} = {i}") for i in range(num_passes))
    segments = union_all(work.keep(_find_candidate_segments(part)) for part in parts)
    home_entries = entries.filter("is_home")
    probes = work.keep(_prefilter_probes(work, home_entries, segments))
    grouped = work.keep(
        _assign_groups(
            work, work.keep(_select_rarest_segments(segments, probes)), probes
        )
    )
    grouped = _split_skewed_groups(
        work, grouped, home_entries, min(limit.segment_width(0), _SHORT_SEGMENT_WIDTH)
    )
    groups_by_line = grouped.groupBy("line").agg(
        F.collect_list("group").alias("groups")
    )
    memberships, num_lines = work.keep_counted(groups_by_line)
    texts = KeyFilter(memberships.select("line"), num_lines).narrow(home_entries)
    texts = texts.selectExpr(
        "line", "place", "length", "edits", f"{_UNMARKED_TEXT} AS text"
    )
    return texts.join(memberships, "line")


def _length_class(length: str) -> str:
    return f"int(log2({length}) * {_CLASSES_PER_DOUBLING})"


def _assign_length_classes(lines: DataFrame, limit: EditLimit) -> DataFrame:
    """Give each line an ID and one row per length class that a similar line could fall in.

    ``is_home`` flags the line's own class. In ``marked``, each space that starts a segment is
    replaced by a line feed. Prepending a space to every line does not change any edit distance.
    """
    widths = [limit.segment_width(i) for i in range(32 * _CLASSES_PER_DOUBLING)]
    eligible = lines.selectExpr(
        "place",
        "' ' || line AS text",
        "length(line) AS length",
        f"int(greatest(length * {limit.percent}L DIV 100, {limit.edits})) AS edits",
        "monotonically_increasing_id() AS line",
    ).filter(f"length >= {limit.min_length}")
    min_class = _length_class(f"greatest(length - edits, {limit.min_length})")
    class_expr = (
        f"explode(sequence({min_class}, {_length_class('length + edits')})) AS class"
    )
    with_width = eligible.selectExpr("*", class_expr).withColumn(
        "width", F.lit(widths)[F.col("class")]
    )
    when_clauses = (
        rf"WHEN {width} THEN regexp_replace(text, '(?s) (.{{{width - 1}}})', '\n$1')"
        for width in sorted(set(widths))
    )
    marked = select_once(
        with_width, "*", f"CASE width {' '.join(when_clauses)} END AS marked"
    )
    return marked.selectExpr(
        "* EXCEPT (text)",
        r"octet_length(marked) - octet_length(replace(marked, '\n')) AS at_words",
        f"class = {_length_class('length')} AS is_home",
        f"class % {_NUM_PARTS} AS part",
    )


def _key(segment_expr: str) -> str:
    return (
        f"shiftrightunsigned(xxhash64({segment_expr}, class), {64 - _KEY_BITS}) AS key"
    )


def _encoded(entries: DataFrame, text_expr: str) -> DataFrame:
    columns = ("line", "length", "edits", "class", "width", "at_words")
    return select_once(
        entries,
        *columns,
        f"{_QUANTIZATION_STEP} AS step",
        f"binary({text_expr}) AS bytes",
    )


def _explode_byte_keys(entries: DataFrame, condition: str) -> DataFrame:
    """Return a row with a segment ``key`` for each offset whose ``byte`` satisfies a condition."""
    start_expr = "explode(sequence(0, length(bytes) - width)) AS start"
    positions = _encoded(entries, _UNMARKED_TEXT).selectExpr("*", start_expr)
    filtered = positions.filter(
        condition.replace("byte", "substring(bytes, start + 1, 1)")
    )
    return _with_segment_key(filtered, "substring(bytes, start + 1, width)")


def _explode_marker_keys(entries: DataFrame) -> DataFrame:
    """Return a row with a segment ``key`` for each line feed marker.

    A block of ``width`` bytes contains at most one marker.
    """
    block_expr = "explode(sequence(0, length(bytes) - width, width)) AS block"
    prefix_expr = (
        r"substring_index(string(substring(bytes, block + 1, width)), '\n', 1)"
    )
    blocks = _encoded(entries, "marked").selectExpr("*", block_expr)
    positions = blocks.selectExpr(
        "*", f"explode(array(block + octet_length({prefix_expr}))) AS start"
    )
    markers = positions.filter("start < block + width")
    return _with_segment_key(markers, "X'20' || substring(bytes, start + 2, width - 1)")


def _with_segment_key(positions: DataFrame, segment_expr: str) -> DataFrame:
    """Add the segment ``key`` and the bounds ``first`` and ``last`` on its character position.

    With multi-byte characters, the byte offset ``start`` does not determine the exact position.
    """
    return positions.selectExpr(
        "*",
        _key(segment_expr),
        "greatest(start - length(bytes) + length + 1, 0) AS first",
        "least(start, length) AS last",
    )


def _pack_quantized(*exprs: str) -> str:
    """Build SQL that quantizes values and packs them into 16-bit fields.

    Only their order matters. Out-of-range values are clamped, so they compare as equal.
    """
    fields = (f"least(greatest(({expr}) DIV step + 16384, 0), 32767)" for expr in exprs)
    return " | ".join(f"shiftleft({field}, {16 * i})" for i, field in enumerate(fields))


def _position_range() -> str:
    length_bounds = ("length - edits", "length + edits")
    return _pack_quantized(
        *length_bounds, "2 * first - length - edits", "2 * last - length + edits"
    )


def _build_probes(home_entries: DataFrame) -> DataFrame:
    """Build the probe side of the join.

    ``spot`` packs the line length and the bounds on twice the probe's offset from the midpoint.
    """

    def explode_probes(lines: DataFrame) -> DataFrame:
        start_condition = (
            f"IF({_USES_WORD_BOUNDARIES}, byte = X'20', {_IS_UTF8_START_BYTE})"
        )
        position_expr = _pack_quantized(
            "length", "2 * first - length", "2 * last - length"
        )
        keys = _explode_byte_keys(lines, start_condition)
        return keys.selectExpr(
            "key AS probe", "line AS prober", f"{position_expr} AS spot"
        )

    is_long = F.col("length") >= _LONG_LINE_THRESHOLD
    return explode_probes(home_entries.filter(~is_long)).union(
        explode_probes(home_entries.filter(is_long)).distinct()
    )


def _build_segments(entries: DataFrame) -> DataFrame:
    """Build the segment side of the join.

    ``reach`` is the range of probe ``spot`` values that a segment can match. ``spare`` is the
    number of segments that its line has beyond the required ``edits + 1``.
    """
    word_aligned = _explode_marker_keys(entries.filter(_USES_WORD_BOUNDARIES))
    split_expr = f"regexp_extract_all({_UNMARKED_TEXT}, '(?s).{{' || width || '}}', 0)"
    fixed_width = entries.filter(f"NOT {_USES_WORD_BOUNDARIES}").selectExpr(
        "*",
        f"{_QUANTIZATION_STEP} AS step",
        f"posexplode({split_expr}) AS (number, piece)",
    )
    fixed_width = fixed_width.selectExpr(
        "*",
        _key("substring(binary(piece), 1, width)"),
        "number * width AS first",
        "number * width AS last",
    )
    range_expr = _position_range()
    return union_all(
        df.selectExpr(
            "key",
            "line",
            "class",
            f"{range_expr} AS reach",
            f"{count_expr} - edits - 1 AS spare",
        )
        for df, count_expr in (
            (word_aligned, "at_words"),
            (fixed_width, "int((length + 1) DIV width)"),
        )
    )


def _find_candidate_segments(entries: DataFrame) -> DataFrame:
    """Return the matched segments of the few lines with more than ``spare`` matched segments."""
    matched = _match_segments(
        _build_segments(entries), _build_probes(entries.filter("is_home"))
    )
    with_counts = matched.selectExpr(
        "*", "count(*) OVER (PARTITION BY line, class) AS met"
    )
    return with_counts.filter("met > spare").drop("met")


def _match_segments(segments: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the segments that match at least one probe.

    ``select_once`` stops Spark from pushing the join into each branch of a union, which would sort
    all the probes again for every branch.
    """
    all_segments = select_once(segments, *segments.columns)
    return all_segments.join(
        probes.hint("merge"), F.expr(_PROBE_JOIN_CONDITION), "left_semi"
    )


def _select_rarest_segments(segments: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the matched segments, dropping each line's ``spare`` most frequently probed ones."""
    probe_counts = (
        probes.groupBy(F.col("probe").alias("key")).count().filter("count > 2")
    )
    matched = lookup_join(
        _match_segments(segments, probes), probe_counts, ["key"], "left"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY line, class ORDER BY count DESC, key) AS n"
    )
    return (
        matched.selectExpr("*", rank_expr)
        .filter("n > spare")
        .select("key", "line", "reach")
    )


def _prefilter_probes(
    work: Workspace, home_entries: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build probes for candidate lines only, keeping those that may match one of ``segments``."""
    line_filter = KeyFilter(*work.keep_counted(segments.select("line").distinct()))
    # A line with fixed-width segments can be similar to another even if none of them matched.
    probe_lines = line_filter.narrow(home_entries.filter(_USES_WORD_BOUNDARIES)).union(
        home_entries.filter(f"NOT {_USES_WORD_BOUNDARIES}")
    )
    key_filter = KeyFilter(segments.selectExpr("key AS probe"), segments.count())
    return key_filter.sift(
        _build_probes(probe_lines), key_filter.at_most // _SEGMENTS_PER_BLOOM_WORD + 1
    )[0]


def _assign_groups(
    work: Workspace, segments: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return the distinct ``(line, group)`` pairs of lines that share a key.

    Keys with the same minimum line ID form one group, so a cluster of similar lines has few groups.
    """
    matched_probes = probes.join(
        segments.hint("merge"), F.expr(_PROBE_JOIN_CONDITION), "left_semi"
    )
    postings = work.keep(segments.drop("reach").union(matched_probes.drop("spot")))
    group_ids = postings.groupBy("key").agg(F.min("line").alias("group"))
    return lookup_join(postings, group_ids, ["key"]).select("line", "group").distinct()


def _split_skewed_groups(
    work: Workspace, grouped: DataFrame, home_entries: DataFrame, width: int
) -> DataFrame:
    """Move lines out of skewed groups if their rarest short segments yield far fewer candidates."""
    group_sizes = grouped.groupBy("group").count()
    skewed_groups, num_rows = work.keep_counted(
        group_sizes.filter(f"count > {CROWD_LINES}")
    )
    if not num_rows:
        return grouped
    with_sizes = lookup_join(
        grouped, broadcast_if_small(skewed_groups, num_rows), ["group"], "left"
    )
    skewed_lines = (
        with_sizes.filter("count IS NOT NULL")
        .groupBy("line")
        .agg(F.max("count").alias("partners"))
    )
    skewed_lines, num_rows = work.keep_counted(skewed_lines)
    fixed_width_cols = {"width": F.lit(width), "at_words": F.lit(0), "class": F.lit(0)}
    lines = repartition_to_cores(
        work.keep(
            KeyFilter(skewed_lines.select("line"), num_rows)
            .narrow(home_entries)
            .withColumns(fixed_width_cols)
        )
    )
    probe_counts = _build_probes(lines).groupBy(F.col("probe").alias("key")).count()
    short_segments = _explode_byte_keys(
        lines, f"start % width = 0 AND {_IS_UTF8_START_BYTE}"
    )
    short_segments = lookup_join(
        short_segments.selectExpr(
            "key", "line", "edits", f"{_position_range()} AS reach"
        ),
        probe_counts,
        ["key"],
    )
    ranked = short_segments.selectExpr(
        "*", f"row_number() {over_clause(['line'], ['count', 'reach'])} AS n"
    )
    rarest = work.keep(ranked.filter("n <= edits + 1"))
    candidate_count = F.expr("IF(max(n) > max(edits), sum(count), NULL) AS load")
    moved = rarest.groupBy("line").agg(candidate_count).join(skewed_lines, "line")
    moved = moved.filter(f"load * {_MIN_GAIN_FACTOR} < partners").selectExpr(
        "line AS moved"
    )
    moved, num_rows = work.keep_counted(moved)
    if not num_rows:
        return grouped
    retained = with_sizes.join(
        moved, F.expr("line = moved AND count IS NOT NULL"), "left_anti"
    )
    rarest = rarest.join(moved, F.expr("line = moved"), "left_semi").select(
        "key", "line", "reach"
    )
    regrouped = _assign_groups(work, rarest, _build_probes(lines)).selectExpr(
        "line", "-1 - group"
    )
    return retained.select("line", "group").union(regrouped)


def _verified(work: Workspace, members: DataFrame) -> DataFrame:
    """Return the ``place`` of each member within the edit limit of an earlier line in its groups.

    Large groups are split into tiles, and each round joins the still unmatched lines against a
    growing number of tiles. A pair is compared only in the first group that it shares, and is
    pruned if its character counts or its distances from a common pivot already differ by too much.
    """
    char_counts = _char_count_expressions(members)
    members = work.keep(
        members.withColumns({name: F.expr(sql) for name, sql in char_counts.items()})
    )
    num_tiles = F.expr(f"int(ceil(sum({_LINE_WEIGHT}) / {TILE_LINES})) AS tiles")
    large_groups = work.keep(
        _explode_groups(members).groupBy("group").agg(num_tiles).filter("tiles > 1")
    )
    num_large, max_tiles = large_groups.selectExpr(
        "count(*)", "coalesce(max(tiles), 1)"
    ).first()
    large_groups = broadcast_if_small(large_groups, num_large)
    if num_large:
        distances_and_count = work.keep_counted(
            _compute_pivot_distances(work, members, large_groups, list(char_counts))
        )
        members = members.join(broadcast_if_small(*distances_and_count), "line", "left")
        exploded = lookup_join(
            _explode_groups(members), large_groups, ["group"], "left"
        ).fillna(1, "tiles")
    else:
        exploded = _explode_groups(members).selectExpr(
            "*", "1 AS tiles", "0 AS pivot", "0 AS distance"
        )
    tiled = exploded.selectExpr("*", "int(pmod(xxhash64(line), tiles)) AS tile")
    max_edits = "least(edits, other_edits)"
    count_diff = " + ".join(
        f"abs({name} - other_{name})" for name in ("length", *char_counts)
    )
    is_match = F.expr(f"""
        group = other_group AND tile = other_tile AND IF(
            abs(length - other_length) <= {max_edits} AND {count_diff} <= 2 * {max_edits}
            AND (pivot = other_pivot AND abs(distance - other_distance) > {max_edits}) IS NOT TRUE
            AND other_place < place AND group = array_min(array_intersect(groups, other_groups)),
            {within_edits("text", "other_text", max_edits)},
            FALSE)""")
    matched, first_tile = [], 0
    while first_tile < max_tiles:
        last_tile = 32 * first_tile
        pending = exploded.filter(f"tiles > {first_tile}")
        if matched:
            pending = pending.join(union_all(matched), "place", "left_anti")
        tile_range = f"sequence({first_tile}, least(tiles - 1, {last_tile}))"
        pending = pending.selectExpr("*", f"explode({tile_range}) AS tile")
        others = tiled.filter(f"tile BETWEEN {first_tile} AND {last_tile}")
        others = others.toDF(*(f"other_{name}" for name in others.columns)).hint(
            "merge"
        )
        matched.append(
            work.keep(pending.join(others, is_match, "left_semi").select("place"))
        )
        first_tile = last_tile + 1
    return union_all(matched).distinct()


def _explode_groups(members: DataFrame) -> DataFrame:
    return members.selectExpr("*", "explode(groups) AS group")


def _compute_pivot_distances(
    work: Workspace,
    members: DataFrame,
    large_groups: DataFrame,
    char_count_cols: list[str],
) -> DataFrame:
    """Compute each line's edit ``distance`` from the ``pivot`` of its largest group.

    The pivot is the member closest to the median length and character counts.
    """
    members = members.filter(f"length < {_LONG_LINE_THRESHOLD}")
    largest_group = lookup_join(
        _explode_groups(members).select("line", "group"), large_groups, ["group"]
    ).groupBy("line")
    largest_group = largest_group.agg(
        F.expr("max(struct(tiles, group)).group AS pivot")
    )
    assigned = work.keep(
        members.join(broadcast_if_small(*work.keep_counted(largest_group)), "line")
    )
    feature_cols = ["length", *char_count_cols]
    medians = (
        F.percentile_approx(name, 0.5, 100).alias(f"usual_{name}")
        for name in feature_cols
    )
    deviation = " + ".join(f"abs({name} - usual_{name})" for name in feature_cols)
    by_pivot = lookup_join(
        assigned, assigned.groupBy("pivot").agg(*medians), ["pivot"]
    ).groupBy("pivot")
    pivots = work.keep(
        by_pivot.agg(F.expr(f"min(struct({deviation}, text, edits)) AS typical"))
    )
    distance = bounded_edit_distance("text", "typical.text", "2 * typical.edits")
    with_pivot = work.keep(
        lookup_join(assigned.select("line", "pivot", "text"), pivots, ["pivot"])
    )
    return repartition_to_cores(with_pivot).selectExpr(
        "line", "pivot", f"{distance} AS distance"
    )


def _char_count_expressions(members: DataFrame) -> dict[str, str]:
    """Build SQL expressions that count the most frequent characters in each text.

    The choice of characters affects only performance.
    """
    characters = members.selectExpr(
        "explode(split(substr(text, 2, 16), '')) AS character"
    )
    frequencies = (
        characters.groupBy("character").count().orderBy(F.desc("count"), "character")
    )
    return {
        f"tally_{i}": (
            f"int((octet_length(text) - octet_length(replace(text, {literals.text(character)})))"
            f" DIV {len(character.encode())})"
        )
        for i, (character, _) in enumerate(frequencies.take(_COUNTED_CHARACTERS))
    }
