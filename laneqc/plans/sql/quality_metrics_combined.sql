select run_folder, Lane, SampleID, "index", coalesce(index2, '') as index2, ReadNumber,
  coalesce(sum(Yield), 0)::bigint as Yield, coalesce(sum(YieldQ30), 0)::bigint as YieldQ30, coalesce(sum(QualityScoreSum), 0)::bigint as QualityScoreSum,
  avg(MeanQualityScorePF) as Mean_quality_pf, avg(PctQ30) as Pct_q30
from (select distinct * from quality_metrics) where "index" is not null group by all
