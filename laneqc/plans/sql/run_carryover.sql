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
), folders as (
  select file_path, run_folder from stats_files
), unknown as (
  select run_folder, u.Lane as Lane, split_part(e.key, '+', 1) as u7,
    case when contains(e.key, '+') then substr(e.key, instr(e.key, '+') + 1) else '' end as u5, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null
  union all
  select run_folder, Lane, "index", coalesce(index2, ''), NumReads from (select distinct * from top_unknown_barcodes)
), barcodes as (
  select run_folder, Lane, u7, u5, coalesce(sum(Reads), 0)::bigint as Reads from unknown group by all
), listed as (
  select f.run_folder, s.Lane, split_part(Index_seq, '+', 1) as i7,
    case when contains(Index_seq, '+') then substr(Index_seq, instr(Index_seq, '+') + 1) else '' end as i5
  from samples s join folders f using (file_path) where Index_seq <> ''
  union
  select run_folder, Lane, split_part(IndexSequence, '-', 1),
    case when contains(IndexSequence, '-') then substr(IndexSequence, instr(IndexSequence, '-') + 1) else '' end
  from demux_stats where IndexSequence <> ''
), held as (
  select distinct s.RunId as Run, l.c.LaneNumber as Lane, s.run_folder, s.file_mtime from lane_el l join stats_files s using (file_path)
  where l.c.LaneNumber is not null
  union
  select distinct regexp_extract(run_folder, '^.*?/facility/seqdata/([^/]+)', 1), Lane, run_folder, file_mtime from demux_stats where Lane is not null
), newest as (
  select Run, Lane, last(run_folder order by file_mtime, run_folder) as run_folder from held group by Run, Lane
), runs as (
  select Run, split_part(Run, '_', 2) as Instrument, lag(Run) over (partition by split_part(Run, '_', 2) order by Run) as Previous_run
  from (select distinct Run from newest)
), own as (
  select distinct Run, i7, i5 from newest join listed using (run_folder, Lane)
), found as (
  select n.Run, u7, u5, b.Reads,
    exists (select 1 from runs r join own o on o.Run = r.Previous_run where r.Run = n.Run and o.i7 = u7 and o.i5 = u5)
    and not exists (select 1 from own o where o.Run = n.Run and o.i7 = u7 and o.i5 = u5) as carried
  from newest n join barcodes b using (run_folder, Lane)
)
select r.Run, any_value(Instrument) as Instrument, any_value(Previous_run) as Previous_run, count(distinct (u7, u5)) filter (where carried) as N_barcodes,
  coalesce(sum(f.Reads) filter (where carried), 0)::bigint as Reads, coalesce(sum(f.Reads), 0)::bigint as Unknown_reads
from runs r left join found f on f.Run = r.Run where r.Previous_run is not null group by r.Run
