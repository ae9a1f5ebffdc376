with unknown_sum as (
  select RunId, Lane, Barcode, coalesce(sum(Reads), 0)::bigint as Reads from (select s.file_path, s.RunId, u.Lane as Lane, e.key as Barcode, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null) where Lane is not null group by RunId, Lane, Barcode
),
occ as (select Barcode, RunId as run, Reads from unknown_sum
        union all
        select case when index2 is null or index2 = '' then "index" else "index" || '+' || index2 end, regexp_extract(run_folder, '/facility/seqdata/([^/]+)', 1), NumReads
        from (select distinct * from top_unknown_barcodes))
select Barcode, count(distinct run)::bigint as N_runs, coalesce(sum(Reads), 0)::bigint as Reads from occ group by Barcode having count(distinct run) >= 2
