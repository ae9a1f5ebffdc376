with lane_el as (
  select s.file_path, s.RunId, li, s.ConversionResults[li] as c
  from stats_files s, unnest(generate_series(1, len(s.ConversionResults))) as t(li)
), sample_el as (
  select l.file_path, l.RunId, l.li, si, l.c.LaneNumber as Lane, l.c.DemuxResults[si] as d
  from lane_el l, unnest(generate_series(1, coalesce(len(l.c.DemuxResults), 0))) as t(si)
  where l.c is not null
), samples as (
  select file_path, RunId, li, si, Lane, d.SampleId as Sample_ID, d.SampleName as Sample_Name,
    d.IndexMetrics[1].IndexSequence as Index_seq, d.NumberReads as Num_reads,
    d.IndexMetrics[1].MismatchCounts['0'] as Perfect_barcode,
    d.IndexMetrics[1].MismatchCounts['1'] as One_mismatch, d.Yield as Yield,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.YieldQ30, 0))), 0)::bigint as Yield_q30,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.QualityScoreSum, 0))), 0)::bigint as Qual_score_sum
  from sample_el where d is not null
), lane_summary as (
  select RunId, Lane, coalesce(sum(Total_cluster_raw), 0)::bigint as Total_cluster_raw,
    coalesce(sum(Total_cluster_pf), 0)::bigint as Total_cluster_pf, coalesce(sum(Total_yield), 0)::bigint as Total_yield
  from (select s.file_path, s.RunId, c.LaneNumber as Lane, c.TotalClustersRaw as Total_cluster_raw, c.TotalClustersPF as Total_cluster_pf, c.Yield as Total_yield
  from stats_files s, unnest(s.ConversionResults) as t(c) where c is not null) where Lane is not null group by RunId, Lane
), summary as (
  select a.RunId, a.Lane, a.Sample_ID, a.first.Sample_Name as Sample_Name, a.first.Index_seq as Index_seq, a.PF_clusters,
    case when l.Total_cluster_pf = 0 then null else a.PF_clusters::double / l.Total_cluster_pf * 100 end as Pct_of_lane,
    case when a.PF_clusters = 0 then null else a.P::double / a.PF_clusters * 100 end as Pct_perfect_barcode,
    a.Y::double / 1e6 as Yield_mbases,
    case when a.Y = 0 then null else a.Q::double / a.Y * 100 end as Pct_q30,
    case when a.Y = 0 then null else a.S::double / a.Y end as Mean_quality
  from (
    select RunId, Lane, Sample_ID,
      arg_min({'Sample_Name': Sample_Name, 'Index_seq': Index_seq}, (file_path, li, si)) as first,
      coalesce(sum(Num_reads), 0)::bigint as PF_clusters, coalesce(sum(Perfect_barcode), 0)::bigint as P,
      coalesce(sum(Yield), 0)::bigint as Y, coalesce(sum(Yield_q30), 0)::bigint as Q, coalesce(sum(Qual_score_sum), 0)::bigint as S
    from samples where Lane is not null and Sample_ID is not null group by RunId, Lane, Sample_ID
  ) a left join lane_summary l on a.RunId = l.RunId and a.Lane = l.Lane
), demux_c as (
  select run_folder, Lane, SampleID, coalesce(IndexSequence, '') as "Index",
    coalesce(sum(NumReads), 0)::bigint as Reads, coalesce(sum(NumPerfectIndexReads), 0)::bigint as Perfect_index_reads,
    coalesce(sum(NumOneMismatchIndexReads), 0)::bigint as One_mismatch_index_reads,
    coalesce(sum(NumTwoMismatchIndexReads), 0)::bigint as Two_mismatch_index_reads,
    avg(PctReads) as Pct_reads, avg(PctPerfectIndexReads) as Pct_perfect_index_reads,
    avg(PctOneMismatchIndexReads) as Pct_one_mismatch_index_reads, avg(PctTwoMismatchIndexReads) as Pct_two_mismatch_index_reads
  from (select distinct * from demux_stats) group by all
)
select RunId as Run, Lane, PF_clusters as Reads, Pct_of_lane / 100 as Share from summary where Sample_ID = 'CTRL_SPIKE'
union all
select c.run_folder, c.Lane, c.Reads, case when t.s = 0 then null else c.Reads::double / t.s end
from demux_c c join (select run_folder, Lane, sum(Reads) s from demux_c group by all) t on t.run_folder = c.run_folder and t.Lane = c.Lane
where c.SampleID = 'CTRL_SPIKE'
