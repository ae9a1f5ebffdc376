with demux_c as (
  select run_folder, Lane, SampleID, coalesce(IndexSequence, '') as "Index",
    coalesce(sum(NumReads), 0)::bigint as Reads, coalesce(sum(NumPerfectIndexReads), 0)::bigint as Perfect_index_reads,
    coalesce(sum(NumOneMismatchIndexReads), 0)::bigint as One_mismatch_index_reads,
    coalesce(sum(NumTwoMismatchIndexReads), 0)::bigint as Two_mismatch_index_reads,
    avg(PctReads) as Pct_reads, avg(PctPerfectIndexReads) as Pct_perfect_index_reads,
    avg(PctOneMismatchIndexReads) as Pct_one_mismatch_index_reads, avg(PctTwoMismatchIndexReads) as Pct_two_mismatch_index_reads
  from (select distinct * from demux_stats) group by all
),
lanes as (select s.run_folder, c from stats_files s, unnest(s.ConversionResults) as t(c) where c is not null),
older as (
  select f.run_folder as Folder, coalesce(l.n, 0)::bigint as N_lanes, coalesce(sm.n, 0)::bigint as N_samples, coalesce(l.pf, 0)::bigint as Total_pf, coalesce(l.u, 0)::bigint as Undetermined
  from (select distinct run_folder from stats_files) f
  left join (select run_folder, count(distinct c.LaneNumber) n, sum(c.TotalClustersPF) pf, sum(c.Undetermined.NumberReads) u from lanes group by all) l on l.run_folder = f.run_folder
  left join (select run_folder, count(distinct d.SampleId) n from lanes, unnest(c.DemuxResults) as t(d) where d is not null group by all) sm on sm.run_folder = f.run_folder
), newer as (
  select run_folder as Folder, count(distinct Lane)::bigint, count(distinct case when SampleID <> 'Undetermined' then SampleID end)::bigint,
    coalesce(sum(Reads), 0)::bigint, coalesce(sum(case when SampleID = 'Undetermined' then Reads end), 0)::bigint
  from demux_c group by all
), b as (select * from older union all select * from newer)
select *, case when Total_pf = 0 then null else Undetermined::double / Total_pf * 100 end as Pct_undetermined from b
