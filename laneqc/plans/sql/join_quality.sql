with demux_c as (
  select run_folder, Lane, SampleID, coalesce(IndexSequence, '') as "Index",
    coalesce(sum(NumReads), 0)::bigint as Reads, coalesce(sum(NumPerfectIndexReads), 0)::bigint as Perfect_index_reads,
    coalesce(sum(NumOneMismatchIndexReads), 0)::bigint as One_mismatch_index_reads,
    coalesce(sum(NumTwoMismatchIndexReads), 0)::bigint as Two_mismatch_index_reads,
    avg(PctReads) as Pct_reads, avg(PctPerfectIndexReads) as Pct_perfect_index_reads,
    avg(PctOneMismatchIndexReads) as Pct_one_mismatch_index_reads, avg(PctTwoMismatchIndexReads) as Pct_two_mismatch_index_reads
  from (select distinct * from demux_stats) group by all
), qs as (
  select run_folder, Lane, SampleID, case when index2 is null or index2 = '' then "index" else "index" || '-' || index2 end as "Index",
    coalesce(sum(Yield), 0)::bigint as Yield, avg(MeanQualityScorePF) as Mean_quality_pf, avg(PctQ30) as Pct_q30
  from (select distinct * from quality_metrics) where not starts_with(ReadNumber, 'I') and "index" is not null group by all
), jq as (
  select d.run_folder, d.Lane, d.SampleID, d."Index", d.Reads, d.Pct_reads, d.Pct_perfect_index_reads, q.Yield, q.Pct_q30, q.Mean_quality_pf
  from demux_c d left join qs q on q.run_folder = d.run_folder and q.Lane = d.Lane and q.SampleID = d.SampleID and q."Index" = d."Index"
)
select * from jq
