with unknown_sum as (
  select RunId, Lane, Barcode, coalesce(sum(Reads), 0)::bigint as Reads from (select s.file_path, s.RunId, u.Lane as Lane, e.key as Barcode, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null) where Lane is not null group by RunId, Lane, Barcode
), topn as (
  select RunId, Lane, row_number() over (partition by RunId, Lane order by Reads desc, Barcode collate "C" asc)::int as Rank, Barcode, Reads
  from unknown_sum qualify Rank <= 20
)
select RunId, Lane, list(Barcode order by Rank) as labels, list(Reads order by Rank) as reads from topn group by RunId, Lane
