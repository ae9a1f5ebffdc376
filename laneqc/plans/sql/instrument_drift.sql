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
), yields as (
  select RunId as Run, Yield as y, Yield_q30 as q from samples
  union all select RunId, 0, 0 from stats_files
  union all
  select regexp_extract(run_folder, '^.*?/facility/seqdata/([^/]+)', 1), case when "index" is null or ReadNumber like 'I%' then 0 else Yield end,
    case when "index" is null or ReadNumber like 'I%' then 0 else YieldQ30 end from (select distinct * from quality_metrics)
), runs as (
  select Run, split_part(Run, '_', 2) as Instrument, case when sum(y) <> 0 then coalesce(sum(q), 0)::double / sum(y) * 100 end as Pct_q30
  from yields group by Run
), before as (
  select r.Run, b.Pct_q30 as p from runs r join runs b on b.Instrument = r.Instrument and b.Run < r.Run and b.Pct_q30 is not null
  qualify row_number() over (partition by r.Run order by b.Run desc) <= 20
)
select r.Run, r.Instrument, r.Pct_q30, count(p)::int as N_before, avg(p) as Baseline,
  case when count(p) >= 3 and min(p) < max(p) then (r.Pct_q30 - avg(p)) / stddev_samp(p) end as Deviation
from runs r left join before b on b.Run = r.Run group by r.Run, r.Instrument, r.Pct_q30
