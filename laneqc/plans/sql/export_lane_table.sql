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
), sheet_lines as (
  select sheet_path, run_folder, i as pos, trim(l, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as line
  from (select sheet_path, run_folder, unnest(string_split(content, chr(10))) as l,
               generate_subscripts(string_split(content, chr(10)), 1) as i from sample_sheets)
), sheet_marked as (
  select *, max(case when starts_with(line, '[') then pos end) over (partition by sheet_path order by pos rows between unbounded preceding and current row) as sec
  from sheet_lines
), sheet_secs as (
  select m.*, s.line as sec_line from sheet_marked m left join sheet_marked s on s.sheet_path = m.sheet_path and s.pos = m.sec
), sheet_cand as (
  select *, row_number() over (partition by sheet_path, sec order by pos) as k_in_sec
  from sheet_secs
  where line <> '' and not starts_with(line, '[')
    and (starts_with(sec_line, '[Data]') or starts_with(sec_line, '[data]') or starts_with(sec_line, '[BCLConvert_Data]'))
), sheet_rows_raw as (
  select r.sheet_path, r.run_folder, row_number() over (partition by r.sheet_path order by r.pos)::int as row_no,
    string_split(h.line, ',') as h, string_split(r.line, ',') as f
  from sheet_cand r join sheet_cand h on h.sheet_path = r.sheet_path and h.sec = r.sec and h.k_in_sec = 1
  where r.k_in_sec > 1
), sheet_rows as (
  select sheet_path, run_folder, row_no,
  case when coalesce(list_position(h, 'Lane'), 0) > 0 then f[list_position(h, 'Lane')] end as "Lane",
  case when coalesce(list_position(h, 'Sample_ID'), 0) > 0 then f[list_position(h, 'Sample_ID')] end as "Sample_ID",
  case when coalesce(list_position(h, 'Sample_Name'), 0) > 0 then f[list_position(h, 'Sample_Name')] end as "Sample_Name",
  case when coalesce(list_position(h, 'Sample_Plate'), 0) > 0 then f[list_position(h, 'Sample_Plate')] end as "Sample_Plate",
  case when coalesce(list_position(h, 'Sample_Well'), 0) > 0 then f[list_position(h, 'Sample_Well')] end as "Sample_Well",
  case when coalesce(list_position(h, 'I7_Index_ID'), 0) > 0 then f[list_position(h, 'I7_Index_ID')] end as "I7_Index_ID",
  case when coalesce(list_position(h, 'index'), 0) > 0 then f[list_position(h, 'index')] end as "index",
  case when coalesce(list_position(h, 'I5_Index_ID'), 0) > 0 then f[list_position(h, 'I5_Index_ID')] end as "I5_Index_ID",
  case when coalesce(list_position(h, 'index2'), 0) > 0 then f[list_position(h, 'index2')] end as "index2",
  case when coalesce(list_position(h, 'Sample_Project'), 0) > 0 then f[list_position(h, 'Sample_Project')] end as "Sample_Project",
  case when coalesce(list_position(h, 'Description'), 0) > 0 then f[list_position(h, 'Description')] end as "Description",
  case when coalesce(list_position(h, 'Original_index'), 0) > 0 then f[list_position(h, 'Original_index')] end as "Original_index",
  case when coalesce(list_position(h, 'Original_Sample_ID'), 0) > 0 then f[list_position(h, 'Original_Sample_ID')] end as "Original_Sample_ID",
  case when coalesce(list_position(h, 'Original_Sample_Name'), 0) > 0 then f[list_position(h, 'Original_Sample_Name')] end as "Original_Sample_Name",
  list_contains(h, 'Lane') as has_lane, list_contains(h, 'index2') as has_index2
  from sheet_rows_raw
), run_projects as (
  select distinct f.RunId, r.Sample_ID, r.Sample_Project
  from sheet_rows r join (select distinct RunId, run_folder from stats_files) f on f.run_folder = r.run_folder
), joined as (
  select s.RunId, s.Lane, s.Sample_ID, s.Sample_Name, p.Sample_Project, s.Index_seq, s.PF_clusters, s.Pct_of_lane,
    s.Pct_perfect_barcode, s.Yield_mbases, s.Pct_q30, s.Mean_quality
  from summary s left join run_projects p on p.RunId = s.RunId and p.Sample_ID = s.Sample_ID
), preads as (
  select RunId, Lane, Sample_Project, coalesce(sum(PF_clusters), 0)::bigint as Reads from joined where Sample_Project is not null group by all
)
select RunId, Lane,
  ['Lane', 'Sample_ID', 'Sample_Name', 'Sample_Project', 'Barcode sequence', 'PF Clusters', '% of the lane', '% Perfect barcode', 'Yield (Mbases)', '% >= Q30 bases', 'Mean Quality Score'] as header,
  list([coalesce(Lane::varchar, ''), coalesce(Sample_ID, ''), coalesce(Sample_Name, ''), coalesce(Sample_Project, ''), coalesce(Index_seq, ''),
        coalesce(format('{:,}', PF_clusters), ''), coalesce(format('{:.2f}', Pct_of_lane), ''), coalesce(format('{:.2f}', Pct_perfect_barcode), ''),
        coalesce(format('{:,.2f}', Yield_mbases), ''), coalesce(format('{:.2f}', Pct_q30), ''), coalesce(format('{:.2f}', Mean_quality), '')]
       order by Sample_ID collate "C", Sample_Project collate "C") as rows
from joined group by RunId, Lane
