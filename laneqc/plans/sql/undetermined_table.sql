with topu as (
  select run_folder, row_number() over (partition by run_folder order by Reads desc, Lane, "index" collate "C", index2 collate "C")::int as Rank,
    Lane, "index", index2, Reads, Pct_of_unknown, Pct_of_all
  from (
    select run_folder, Lane, "index", coalesce(index2, '') as index2, coalesce(sum(NumReads), 0)::bigint as Reads,
      avg(PctOfUnknownBarcodes) as Pct_of_unknown, avg(PctOfAllReads) as Pct_of_all
    from (select distinct * from top_unknown_barcodes) group by all
  ) qualify Rank <= 200
)
select *, reverse(translate("index", 'ACGT', 'TGCA')) as index_RC, reverse(translate(index2, 'ACGT', 'TGCA')) as index2_RC,
  case when index2 = '' then "index" else "index" || '+' || index2 end as Barcode,
  case when index2 = '' then reverse(translate("index", 'ACGT', 'TGCA')) else reverse(translate("index", 'ACGT', 'TGCA')) || '+' || index2 end as Barcode_I1_RC,
  case when index2 = '' then '' else "index" || '+' || reverse(translate(index2, 'ACGT', 'TGCA')) end as Barcode_I2_RC
from topu
