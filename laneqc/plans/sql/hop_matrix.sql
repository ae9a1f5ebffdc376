with hop as (
  select run_folder, Lane, SampleID, "index", index2, coalesce(sum(NumReads), 0)::bigint as Reads,
    avg(PctOfHoppedReads) as Pct_of_hopped, avg(PctOfAllReads) as Pct_of_all
  from (select run_folder, file_mtime, Lane, coalesce(SampleID, 'UNKNOWN') as SampleID, "index", index2, NumReads, PctOfHoppedReads, PctOfAllReads
        from (select distinct * from index_hopping_counts))
  where run_folder is not null and file_mtime is not null and Lane is not null and "index" is not null and index2 is not null
    and NumReads is not null and PctOfHoppedReads is not null and PctOfAllReads is not null and PctOfHoppedReads > 0.05
  group by all
), hm as (select run_folder, Lane, "index" || '-' || index2 as "Index", coalesce(sum(Reads), 0)::bigint as Reads from hop group by all)
select * from hm
