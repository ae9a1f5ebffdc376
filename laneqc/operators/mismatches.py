"""What another mismatch setting of the demultiplexing would gain and cost, lane by lane."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.numbers import sum0

LANE = ["run_folder", "Lane"]


#: The lowest bit of each of the 20 three-bit letters of a packed index.
LOW_BITS = sum(1 << 3 * k for k in range(20))


def _packed(side: str) -> F.Column:
    """An index of up to 20 of the letters ACGTN as a number of three bits a letter; null for any other text."""
    digits = F.concat(F.lit("0"), F.translate(side, "ACGTN", "01234"))
    return F.when(F.col(side).rlike(r"\A[ACGTN]{0,20}\z"), F.conv(digits, 8, 10).cast("long"))


def _differences(side: str, most: int) -> str:
    """SQL count of the positions in which a row and index pair ``x`` differ; more than ``most`` for unequal lengths."""
    a, b, bits = f"x.{side}", side, f"(x.p{side} ^ p{side})"
    places = f"sequence(1, greatest(length({a}), 1))"
    return (
        f"CASE WHEN length({a}) <> length({b}) THEN {most + 1} "
        f"WHEN {bits} IS NOT NULL THEN bit_count(({bits} | shiftright({bits}, 1) | shiftright({bits}, 2)) & {LOW_BITS}L) "
        f"ELSE size(filter({places}, p -> substr({a}, p, 1) <> substr({b}, p, 1))) END"
    )


def mismatch_setting_gain(barcodes: DataFrame, indexes: DataFrame, settings: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Per folder, lane and setting m: unknown reads within m of one sample index or of several, and colliding indexes.

    Two index pairs collide if a read could be within m of both, that is, if
    they are within 2m of each other.  ``barcodes`` and ``indexes`` come from
    ``undetermined.unknown_barcodes`` and ``undetermined.listed_indexes``.  Each
    barcode meets the list of its lane's indexes, which is as long as the lane
    has samples, so no row is made for a pair.
    """
    most = 2 * max(settings)
    indexes = indexes.where("Lane IS NOT NULL")
    packed = {"pi7": _packed("i7"), "pi5": _packed("i5")}
    lanes = indexes.withColumns(packed).groupBy(*LANE).agg(F.collect_list(F.struct("i7", "i5", "pi7", "pi5")).alias("pairs"))
    rows = barcodes.withColumn("listed", F.lit(False)).unionByName(indexes.withColumn("listed", F.lit(True)), allowMissingColumns=True)
    first, second = _differences("i7", most), _differences("i5", most)
    distance = f"if({first} > {most}, {most + 1}, greatest({first}, {second}))"  # most pairs differ enough on i7 alone
    near = F.expr(f"filter(transform(pairs, x -> {distance}), d -> d <= {most})")
    measured = rows.withColumns(packed).join(lanes, LANE).select(*LANE, "listed", "Reads", near.alias("near"))
    sums = []
    for m in settings:
        hits = F.expr(f"size(filter(near, d -> d <= {m}))")
        unknown = ~F.col("listed")
        sums += [
            F.count_if(unknown & (hits == 1)).alias(f"one{m}"),
            sum0(F.when(unknown & (hits == 1), F.col("Reads"))).alias(f"reads{m}"),
            sum0(F.when(unknown & (hits > 1), F.col("Reads"))).alias(f"several{m}"),
            # An index pair is always near itself.
            F.count_if(F.col("listed") & F.expr(f"size(filter(near, d -> d <= {2 * m})) > 1")).alias(f"colliding{m}"),
        ]
    each = F.array(*[
        F.struct(F.lit(m).alias("Mismatches"), F.col(f"one{m}").alias("N_barcodes"), F.col(f"reads{m}").alias("Reads"),
                 F.col(f"several{m}").alias("Ambiguous_reads"), F.col(f"colliding{m}").alias("N_colliding"))
        for m in settings
    ])
    return measured.groupBy(*LANE).agg(*sums).select(*LANE, F.inline(each))
