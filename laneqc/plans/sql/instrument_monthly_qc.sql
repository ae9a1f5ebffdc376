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
),
r as (select split_part(RunId, '_', 2) as Instrument, '20' || substr(RunId, 1, 2) || '-' || substr(RunId, 3, 2) as Month, count(distinct RunId)::bigint as N_runs,
        coalesce(sum(Total_cluster_pf), 0)::bigint as Total_cluster_pf from lane_summary group by all),
q as (select split_part(RunId, '_', 2) as Instrument, '20' || substr(RunId, 1, 2) || '-' || substr(RunId, 3, 2) as Month,
        coalesce(sum(Yield_q30), 0) as q, coalesce(sum(Yield), 0) as y from samples group by all)
select r.Instrument, r.Month, r.N_runs, r.Total_cluster_pf, case when q.y = 0 then null else q.q::double / q.y * 100 end as Pct_q30
from r left join q on q.Instrument = r.Instrument and q.Month = r.Month
