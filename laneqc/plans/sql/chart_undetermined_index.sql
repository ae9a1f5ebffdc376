with topu as (
  select run_folder, row_number() over (partition by run_folder order by Reads desc, Lane, "index" collate "C", index2 collate "C")::int as Rank,
    Lane, "index", index2, Reads, Pct_of_unknown, Pct_of_all
  from (
    select run_folder, Lane, "index", coalesce(index2, '') as index2, coalesce(sum(NumReads), 0)::bigint as Reads,
      avg(PctOfUnknownBarcodes) as Pct_of_unknown, avg(PctOfAllReads) as Pct_of_all
    from (select distinct * from top_unknown_barcodes) group by all
  ) qualify Rank <= 200
)
select run_folder, Lane, 'Undetermined - Lane ' || Lane as Title,
  list(case when index2 = '' then "index" else "index" || '-' || index2 end order by Rank) as labels, list(Reads order by Rank) as reads
from topu group by run_folder, Lane
