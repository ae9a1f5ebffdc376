with lane_el as (
  select s.RunId, c from stats_files s, unnest(s.ConversionResults) as t(c) where c is not null
), sample_el as (
  select RunId, c.LaneNumber as Lane, d from lane_el, unnest(c.DemuxResults) as t(d) where d is not null
)
select RunId, Lane, d.SampleId as Sample_ID,
  coalesce(sum(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.Yield, 0)))), 0)::bigint as Read_yield,
  coalesce(sum(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.YieldQ30, 0)))), 0)::bigint as Yield_q30,
  coalesce(sum(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.QualityScoreSum, 0)))), 0)::bigint as Qual_score_sum,
  coalesce(sum(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.TrimmedBases, 0)))), 0)::bigint as Trimmed_bases
from sample_el where Lane is not null and d.SampleId is not null group by RunId, Lane, d.SampleId
