with samples as (
  select s.RunId, c.LaneNumber as Lane, d
  from stats_files s, unnest(s.ConversionResults) as t(c), unnest(c.DemuxResults) as t2(d)
  where d is not null
), reads as (
  select RunId, Lane, r.ReadNumber as ReadNumber, r.Yield as y, r.YieldQ30 as q, r.QualityScoreSum as qs
  from samples, unnest(d.ReadMetrics) as t3(r)
  where Lane is not null and r.ReadNumber is not null
)
select RunId, Lane, ReadNumber, Yield, Yield_q30,
  case when Yield = 0 then null else Yield_q30::double / Yield * 100 end as Pct_q30,
  case when Yield = 0 then null else S::double / Yield end as Mean_quality
from (
  select RunId, Lane, ReadNumber, coalesce(sum(y), 0)::bigint as Yield, coalesce(sum(q), 0)::bigint as Yield_q30,
    coalesce(sum(qs), 0)::bigint as S
  from reads group by all
)
