with demux_c as (
  select run_folder, Lane, SampleID, coalesce(IndexSequence, '') as "Index",
    coalesce(sum(NumReads), 0)::bigint as Reads, coalesce(sum(NumPerfectIndexReads), 0)::bigint as Perfect_index_reads,
    coalesce(sum(NumOneMismatchIndexReads), 0)::bigint as One_mismatch_index_reads,
    coalesce(sum(NumTwoMismatchIndexReads), 0)::bigint as Two_mismatch_index_reads,
    avg(PctReads) as Pct_reads, avg(PctPerfectIndexReads) as Pct_perfect_index_reads,
    avg(PctOneMismatchIndexReads) as Pct_one_mismatch_index_reads, avg(PctTwoMismatchIndexReads) as Pct_two_mismatch_index_reads
  from (select distinct * from demux_stats) group by all
)
select * from demux_c
